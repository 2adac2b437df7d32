-- The archive with each row's start and duration in microseconds, and its UTC day and week.
SELECT *,
       epoch_us(event_time) AS utime,
       round(query_time_secs * 1e6)::BIGINT AS micros,
       make_timestamp(epoch_us(event_time))::DATE AS event_date,
       date_trunc('week', make_timestamp(epoch_us(event_time)))::DATE AS week_start
FROM statement_archive
