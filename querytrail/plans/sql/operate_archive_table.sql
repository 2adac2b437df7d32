WITH history AS (SELECT event_time, query, digest_text FROM ({{append_columnar}})),
everything AS (FROM history UNION ALL SELECT event_time, query, digest_text FROM ({{conform_events}})),
phases AS (
    SELECT 'loaded' AS phase, * FROM history
    UNION ALL SELECT 'streamed', * FROM everything
    UNION ALL SELECT 'maintained', * FROM everything
    WHERE date_trunc('second', event_time) + INTERVAL 90 DAY > TIMESTAMP '2025-04-17 12:00:00'
)
SELECT phase, event_time::DATE AS event_date, count(*) AS events,
       sum(strlen(query))::BIGINT AS query_bytes, min(event_time) AS first_event,
       count(*) FILTER (query LIKE '%canary_marker%') AS markers,
       count(*) FILTER (query LIKE '%canary_marker%' AND digest_text <> '') AS with_digest
FROM phases
GROUP BY ALL
