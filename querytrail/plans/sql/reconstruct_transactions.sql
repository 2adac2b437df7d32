WITH ordered AS (
    SELECT *, count(*) FILTER (in_transaction IS NOT TRUE) OVER w AS run,
           lead(seq) OVER w AS next_seq, lead(sql_command) OVER w AS next_command,
           lead(arrival_utime) OVER w AS next_arrival
    FROM ({{feed_events}})
    WHERE connection_id IS NOT NULL
    WINDOW w AS (PARTITION BY source_id, connection_id ORDER BY seq)
)
SELECT source_id, min(seq) AS first_seq, connection_id, count(*) AS statements,
       coalesce(sum(query_time_secs), 0) AS busy_secs,
       arg_max(CASE WHEN next_seq IS NULL THEN 'open'
                    WHEN next_command IN ('COMMIT', 'ROLLBACK') THEN lower(next_command)
                    ELSE 'other' END, seq) AS outcome,
       arg_max(coalesce(next_arrival, arrival_utime), seq) - arg_min(arrival_utime, seq)
           AS span_micros
FROM ordered
WHERE in_transaction
GROUP BY source_id, connection_id, run
