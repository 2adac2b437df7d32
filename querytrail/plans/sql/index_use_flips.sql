WITH days AS (
    SELECT "schema", digest_hash, event_date, count(*) AS executions,
           avg(query_time_secs) AS mean_secs, avg(no_index_used::INTEGER) > 0.5 AS unindexed
    FROM ({{timed_archive}})
    WHERE status = 0 AND digest_hash <> ''
    GROUP BY ALL
)
SELECT "schema", digest_hash, event_date, lag(event_date) OVER w AS previous_date,
       if(unindexed, 'lost', 'regained') AS change, executions, mean_secs,
       lag(mean_secs) OVER w AS previous_mean_secs
FROM days
WINDOW w AS (PARTITION BY "schema", digest_hash ORDER BY event_date)
QUALIFY unindexed <> lag(unindexed) OVER w
