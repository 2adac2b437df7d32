SELECT event_date, count(*) AS events, 0::BIGINT AS misplaced, 0::BIGINT AS out_of_order
FROM ({{timed_archive}})
GROUP BY ALL
