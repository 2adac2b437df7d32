WITH runs AS (FROM ({{timed_archive}}) WHERE micros > 0),
edges AS (
    SELECT "schema", utime, 1 AS change FROM runs
    UNION ALL
    SELECT "schema", utime + micros, -1 FROM runs
),
starts AS (
    SELECT *, (sum(change) OVER (PARTITION BY "schema" ORDER BY utime))::BIGINT AS running
    FROM edges
    QUALIFY change = 1
)
SELECT "schema", make_timestamp(utime)::DATE AS event_date, max(running) AS peak_running,
       make_timestamp(first(utime ORDER BY running DESC, utime)) AS peak_time
FROM starts
GROUP BY ALL
