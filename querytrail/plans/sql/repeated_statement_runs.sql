WITH marked AS (
    SELECT *, (digest_hash = lag(digest_hash) OVER w AND utime - lag(utime) OVER w <= 1000000)
               IS NOT TRUE AS breaks
    FROM ({{timed_archive}})
    WINDOW w AS (PARTITION BY connection_id, client_ip, port ORDER BY utime, digest_hash)
),
numbered AS (
    SELECT *, count(*) FILTER (breaks)
        OVER (PARTITION BY connection_id, client_ip, port ORDER BY utime, digest_hash) AS run
    FROM marked
)
SELECT connection_id, client_ip, port, digest_hash, make_timestamp(min(utime)) AS first_time,
       make_timestamp(max(utime)) AS last_time, count(*) AS executions,
       sum(query_time_secs) AS total_secs, count(DISTINCT query) AS distinct_texts
FROM numbered
WHERE digest_hash <> ''
GROUP BY connection_id, client_ip, port, digest_hash, run
HAVING count(*) >= 10
