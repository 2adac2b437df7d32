SELECT table_name, count(*) AS statements,
       count(*) FILTER (sql_command IN ('INSERT', 'REPLACE', 'UPDATE', 'DELETE')
                        AND mentioned[1] = table_name) AS writes,
       count(DISTINCT "user") AS users, sum(query_time_secs) AS total_secs,
       max(event_time) AS last_used
FROM (SELECT *, unnest(list_distinct(mentioned)) AS table_name FROM ({{statement_tables}}))
GROUP BY table_name
