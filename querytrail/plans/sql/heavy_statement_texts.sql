SELECT query, count(*) AS executions
FROM statement_archive
GROUP BY query
HAVING count(*) * 1000 >= (SELECT count(*) FROM statement_archive)
