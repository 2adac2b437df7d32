WITH marked AS (
    SELECT *, query_start_utime - lag(query_start_utime) OVER (
        PARTITION BY source_id, connection_id ORDER BY query_start_utime) > 300000000 AS breaks
    FROM statement_feed
    WHERE connection_id IS NOT NULL AND query_start_utime >= 0
),
numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (
        PARTITION BY source_id, connection_id ORDER BY query_start_utime) AS run
    FROM marked
)
SELECT source_id, connection_id, make_timestamp(min(query_start_utime)) AS session_start,
       make_timestamp(max(query_start_utime)) AS last_start, count(*) AS statements,
       coalesce(sum(query_time_secs), 0) AS busy_secs
FROM numbered
GROUP BY source_id, connection_id, run
