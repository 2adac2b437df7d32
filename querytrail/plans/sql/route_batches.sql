WITH span AS (SELECT (min(arrival_utime) + max(arrival_utime)) // 2 FROM statement_feed)
SELECT CASE WHEN arrival_utime <= (FROM span) THEN 'native' ELSE 'http' END AS transport,
       event_time::DATE AS event_date, count(*) AS events
FROM ({{fill_sentinels}})
GROUP BY 1, 2
