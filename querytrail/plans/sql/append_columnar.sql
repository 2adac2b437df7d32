SELECT * EXCLUDE (utime, micros, week_start) REPLACE (make_timestamp(utime) AS event_time)
FROM ({{timed_archive}})
