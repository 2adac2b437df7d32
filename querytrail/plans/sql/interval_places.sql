-- Each event with its one-second interval, and its place in it from 0.
SELECT *, arrival_utime // 1000000 * 1000000 AS interval_utime,
       row_number() OVER (PARTITION BY source_id, arrival_utime // 1000000 ORDER BY seq) - 1
           AS place
FROM ({{feed_events}})
