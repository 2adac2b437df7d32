WITH runs AS (
    SELECT utime, utime + micros AS ended, utime // 3600000000 AS first_hour,
           greatest(utime, utime + micros - 1) // 3600000000 AS last_hour
    FROM ({{timed_archive}})
),
pieces AS (SELECT *, unnest(range(first_hour, last_hour + 1)) AS h FROM runs),
hours AS (SELECT unnest(range(min(first_hour), max(last_hour) + 1)) AS h FROM runs),
loads AS (
    SELECT make_timestamp(h * 3600000000) AS hour_start,
           count(*) FILTER (h = first_hour) AS started,
           coalesce(sum(least(ended, (h + 1) * 3600000000) - greatest(utime, h * 3600000000))
                        FILTER (utime IS NOT NULL), 0)::BIGINT AS busy_micros
    FROM hours LEFT JOIN pieces USING (h)
    GROUP BY h
)
SELECT *, busy_micros / 3600000000 AS mean_running,
       (sum(started) OVER (ORDER BY hour_start ROWS 23 PRECEDING))::BIGINT AS started_24h
FROM loads
