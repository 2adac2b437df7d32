-- What the files on disk hold after each of two daily runs, without their number and size.
WITH days AS (
    SELECT event_date, count(*) AS events, event_date <= DATE '2025-04-12' AS is_aged,
           count(*) FILTER (
               date_trunc('second', make_timestamp(utime)) + INTERVAL 90 DAY
               <= TIMESTAMP '2025-04-14 12:00:00'
           ) AS overdue
    FROM ({{timed_archive}})
    GROUP BY event_date
),
states AS (
    SELECT event_date, 'live' AS state, if(is_aged, 'zstd', 'lz4') AS codec,
           events - overdue AS events, 0::BIGINT AS overdue
    FROM days WHERE days.events > days.overdue
    UNION ALL
    SELECT event_date, if(overdue > 0, 'expired', 'recompressed'), 'lz4', events, overdue
    FROM days WHERE is_aged
)
FROM (VALUES (1), (2)) AS runs(run_no), states
