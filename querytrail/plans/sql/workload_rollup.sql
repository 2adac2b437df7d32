SELECT (3 - bit_count(grouping("schema", "user", sql_command)))::INTEGER AS level,
       "schema", "user", sql_command, count(*) AS statements,
       count(DISTINCT (connection_id, client_ip, port)) AS connections,
       sum(query_time_secs) AS total_secs, sum(lock_time_secs) AS lock_secs,
       sum(COLUMNS('^(rows_examined|rows_affected|bytes_.*)$'))::BIGINT AS "\0"
FROM statement_archive
GROUP BY ROLLUP ("schema", "user", sql_command)
HAVING count(*) > 0
