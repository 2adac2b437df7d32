SELECT source_id, variable_name, sampled_at::DATE AS sample_date, count(*) AS samples,
       sum(CASE WHEN earlier IS NULL THEN 0 WHEN reading < earlier THEN reading
                ELSE reading - earlier END)::BIGINT AS increase,
       count(*) FILTER (reading < earlier) AS resets
FROM (
    SELECT *,
           lag(reading) OVER (PARTITION BY source_id, variable_name ORDER BY sampled_at) AS earlier
    FROM ({{status_readings}})
    WHERE variable_name IN ('events_captured', 'events_archived', 'events_dropped', 'flush_errors')
)
GROUP BY ALL
