-- The events that can wait or block, with their times in microseconds.
SELECT source_id, seq, "schema", connection_id, query_start_utime AS began,
       query_start_utime + round(query_time_secs * 1e6)::BIGINT AS ended,
       round(lock_time_secs * 1e6)::BIGINT AS wait_micros,
       sql_command IN ('INSERT', 'REPLACE', 'UPDATE', 'DELETE') AS writes
FROM ({{feed_events}})
WHERE query_start_utime >= 0 AND query_time_secs IS NOT NULL AND lock_time_secs IS NOT NULL
  AND connection_id IS NOT NULL AND "schema" IS NOT NULL
