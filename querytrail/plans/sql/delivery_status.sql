WITH attempts AS (
    SELECT DISTINCT *, attempt = max(attempt) OVER (PARTITION BY batch_key) AS is_state
    FROM flush_log
),
status AS (
    SELECT source_id,
           sum(if(is_state, captured, 0))::BIGINT AS events_captured,
           sum(if(is_state, archived, 0))::BIGINT AS events_archived,
           sum(if(is_state, dropped, 0))::BIGINT AS events_dropped,
           sum(if(is_state, pending, 0))::BIGINT AS queue_depth,
           count(*) FILTER (NOT ok) AS flush_errors,
           max(if(ok, flush_utime, 0)) AS last_flush_utime
    FROM attempts
    GROUP BY ALL
)
FROM status UNPIVOT (variable_value FOR variable_name IN (COLUMNS(* EXCLUDE source_id)))
