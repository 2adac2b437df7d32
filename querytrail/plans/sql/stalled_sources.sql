SELECT source_id, sampled_at, queue_depth, flush_errors,
       epoch_us(sampled_at) - nullif(last_flush_utime, 0) AS silent_micros
FROM ({{status_readings}})
PIVOT (max(reading) FOR variable_name IN ('queue_depth', 'flush_errors', 'last_flush_utime'))
WHERE queue_depth > 0 AND epoch_us(sampled_at) - last_flush_utime > 60000000
