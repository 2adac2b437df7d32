-- The partitions before and after a change to months and 60 days, without their number of files.
WITH history AS (SELECT event_time, query FROM ({{append_columnar}})),
everything AS (FROM history UNION ALL SELECT event_time, query FROM ({{conform_events}})),
phases AS (
    SELECT 'default' AS phase, * FROM history
    UNION ALL SELECT 'migrated', * FROM history
    UNION ALL SELECT 'streamed', * FROM everything
    UNION ALL SELECT 'expired', * FROM everything
    WHERE date_trunc('second', event_time) + INTERVAL 60 DAY > TIMESTAMP '2025-04-17 12:00:00'
)
SELECT phase,
       if(phase = 'default', event_time, date_trunc('month', event_time))::DATE AS partition_start,
       count(*) AS events, sum(strlen(query))::BIGINT AS query_bytes,
       min(event_time) AS first_event, 0::BIGINT AS unordered_files
FROM phases
GROUP BY ALL
