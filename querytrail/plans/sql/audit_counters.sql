SELECT "schema", query, count(*) AS executions, min(read_rnd_next) AS min_value,
       max(read_rnd_next) AS max_value, min_value > 0 AND min_value = max_value AS per_statement
FROM statement_archive
GROUP BY "schema", query
HAVING count(*) > 1
