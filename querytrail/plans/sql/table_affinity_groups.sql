WITH RECURSIVE links AS (
    SELECT DISTINCT table_name, unnest(mentioned) AS other
    FROM (SELECT mentioned, unnest(mentioned) AS table_name FROM ({{statement_tables}}))
),
reach AS (
    FROM links
    UNION
    SELECT r.table_name, l.other FROM reach r JOIN links l ON l.table_name = r.other
)
SELECT table_name, min(other) AS group_name, count(*) AS group_size,
       (SELECT count(*) - 1 FROM links l WHERE l.table_name = r.table_name) AS neighbours
FROM reach r
GROUP BY table_name
