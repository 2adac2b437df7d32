SELECT event_date, count(*) AS events, min(event_time) AS first_event,
       max(event_time) AS last_event, sum(rows_examined)::BIGINT AS rows_examined
FROM ({{append_columnar}})
WHERE date_trunc('second', event_time) + INTERVAL 90 DAY > TIMESTAMP '2025-04-14 12:00:00'
GROUP BY ALL
