WITH routes AS (
    SELECT "schema", regexp_matches(query, 'route=''[^'']*''') AS tagged,
           regexp_extract(query, 'route=''([^'']*)''', 1) AS route,
           count(*) AS statements, count(*) FILTER (status <> 0) AS failed,
           count(DISTINCT nullif(digest_hash, '')) AS shapes, sum(query_time_secs) AS total_secs
    FROM statement_archive
    GROUP BY ALL
)
SELECT *, total_secs / nullif(sum(total_secs) OVER (PARTITION BY "schema"), 0) AS share FROM routes
