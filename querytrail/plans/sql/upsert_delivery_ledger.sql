SELECT * REPLACE (coalesce(error, '') AS error),
       min(flush_utime) OVER (PARTITION BY batch_key) AS first_flush_utime
FROM flush_log
QUALIFY row_number() OVER (PARTITION BY batch_key ORDER BY attempt DESC) = 1
