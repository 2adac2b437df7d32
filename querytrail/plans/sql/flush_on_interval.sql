SELECT event_time::DATE AS event_date, count(*) AS events FROM ({{fill_sentinels}}) GROUP BY ALL
