WITH coded AS (
    SELECT *, (coalesce(status, 0) & 65535)::INTEGER AS code
    FROM ({{feed_events}})
    WHERE connection_id IS NOT NULL
),
marked AS (
    SELECT *, (lag(code) OVER w IN (1205, 1213) AND lag(query) OVER w = query) IS TRUE AS is_retry
    FROM coded
    WINDOW w AS (PARTITION BY source_id, connection_id ORDER BY seq)
),
chained AS (
    SELECT *, max(seq) FILTER (NOT is_retry)
               OVER (PARTITION BY source_id, connection_id ORDER BY seq) AS first_seq
    FROM marked
    WHERE is_retry OR code IN (1205, 1213)
)
SELECT source_id, first_seq, connection_id, count(*) AS attempts,
       arg_min(code, seq) AS first_status, arg_max(code, seq) AS final_status,
       arg_max(arrival_utime, seq) - arg_min(arrival_utime, seq) AS elapsed_micros
FROM chained
GROUP BY ALL
