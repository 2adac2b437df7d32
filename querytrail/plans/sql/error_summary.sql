WITH failed AS (
    SELECT *, regexp_replace(error_message, '[0-9]+', '?', 'g') AS message_pattern,
           count(*) OVER (PARTITION BY "schema") AS schema_rows
    FROM ({{append_columnar}})
    QUALIFY status <> 0
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY "schema", status, sqlstate, message_pattern, digest_hash)
               AS shape_rows
    FROM failed
)
SELECT "schema", status, sqlstate, message_pattern, count(*) AS failures,
       count(DISTINCT "user") AS users, count(*) / max(schema_rows) AS share,
       first(digest_hash ORDER BY shape_rows DESC, digest_hash) AS top_digest_hash,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM counted
GROUP BY ALL
