SELECT "schema", digest_hash, count(*) AS reads, count(*) FILTER (hit) AS hits,
       sum(query_time_secs) FILTER (hit) AS hit_secs
FROM (
    SELECT *, utime - lag(utime) OVER (
        PARTITION BY "schema", query ORDER BY utime, query_time_secs, digest_hash
    ) <= 60000000 AS hit
    FROM ({{timed_archive}})
    WHERE sql_command = 'SELECT' AND status = 0 AND NOT in_transaction
)
GROUP BY "schema", digest_hash
HAVING bool_or(hit)
