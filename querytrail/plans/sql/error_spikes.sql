WITH hours AS (
    SELECT "schema", date_trunc('hour', event_time) AS hour_start, count(*) AS statements,
           count(*) FILTER (status <> 0) AS failures
    FROM ({{append_columnar}})
    GROUP BY ALL
)
SELECT h.*, sum(b.statements)::BIGINT AS base_statements, sum(b.failures)::BIGINT AS base_failures
FROM hours h
JOIN hours b ON b."schema" = h."schema"
 AND b.hour_start < h.hour_start AND b.hour_start >= h.hour_start - INTERVAL 168 HOUR
WHERE h.failures >= 3
GROUP BY h."schema", h.hour_start, h.statements, h.failures
HAVING h.failures * sum(b.statements) > 3 * sum(b.failures) * h.statements
