WITH ordered AS (
    SELECT *, row_number() OVER w AS place, count(*) FILTER (ok) OVER w - ok::INTEGER AS successes
    FROM (SELECT DISTINCT * FROM flush_log WHERE captured > 0)
    WINDOW w AS (PARTITION BY source_id ORDER BY flush_utime, batch_key, attempt)
)
SELECT source_id, row_number() OVER (PARTITION BY source_id ORDER BY successes) AS outage_no,
       min(flush_utime) FILTER (NOT ok) AS first_failure_utime,
       max(flush_utime) FILTER (NOT ok) AS last_failure_utime,
       min(flush_utime) FILTER (ok) AS recovered_utime,
       count(*) FILTER (NOT ok) AS failed_attempts,
       count(DISTINCT batch_key) FILTER (NOT ok) AS batches,
       arg_min(coalesce(error, ''), place) AS first_error
FROM ordered
GROUP BY source_id, successes
HAVING NOT bool_and(ok)
