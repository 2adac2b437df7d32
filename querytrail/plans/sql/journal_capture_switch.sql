WITH fed AS (
    SELECT make_timestamp(arrival_utime) AS arrived, accepted, 4096 AS max_bytes,
           coalesce(query, '') AS query,
           arrived >= TIMESTAMP '2025-04-13 06:00:00' AND arrived < TIMESTAMP '2025-04-14 06:00:00'
           OR arrived >= TIMESTAMP '2025-04-14 15:00:00' AND arrived < TIMESTAMP '2025-04-15 15:00:00'
           OR arrived >= TIMESTAMP '2025-04-16 06:00:00' AS is_on
    FROM ({{checked_feed}})
),
runs(run_no, run_at) AS (
    VALUES (1, TIMESTAMP '2025-04-14'), (2, TIMESTAMP '2025-04-16'), (3, TIMESTAMP 'infinity')
)
SELECT run_no, count(arrived) AS fed, count(*) FILTER (NOT is_on) AS skipped,
       count(*) FILTER (is_on AND NOT accepted) AS rejected,
       count(*) FILTER (is_on AND accepted) AS archived,
       coalesce(sum(strlen({{query_within_max_bytes}})) FILTER (is_on AND accepted), 0)::BIGINT
           AS query_bytes
FROM runs LEFT JOIN fed ON arrived < run_at
GROUP BY run_no
