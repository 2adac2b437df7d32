WITH refs AS (
    SELECT unnest(list_distinct(mentioned)) AS name, mentioned[1] AS first_name, rows_affected,
           sql_command IN ('INSERT', 'REPLACE', 'UPDATE', 'DELETE') AS changes_rows,
           regexp_extract(digest_text, '(?s) (?:WHERE|ON|GROUP BY|ORDER BY) (.*)', 1) AS clauses
    FROM ({{statement_tables}})
),
loaded AS (
    SELECT index_id, count(name) AS statements,
           count(name) FILTER (changes_rows AND name = first_name) AS writes,
           sum(rows_affected) FILTER (changes_rows AND name = first_name) AS changed,
           count(name) FILTER (contains(clauses, '`' || column_names[1] || '`')) AS uses
    FROM table_indexes LEFT JOIN refs ON name = "schema" || '.' || table_name
    GROUP BY index_id
),
judged AS (
    SELECT index_id, "schema", table_name, index_name,
           CASE WHEN EXISTS (
               FROM table_indexes o
               WHERE o."schema" = i."schema" AND o.table_name = i.table_name
                 AND o.column_names[1:len(i.column_names)] = i.column_names
                 AND (len(o.column_names) > len(i.column_names) OR o.is_unique OR o.index_id < i.index_id)
           ) THEN 'redundant' WHEN uses = 0 THEN 'unused' END AS reason,
           statements, writes, coalesce(changed, 0)::BIGINT AS rows_affected
    FROM table_indexes i JOIN loaded USING (index_id)
    WHERE NOT is_unique
)
SELECT * FROM judged WHERE reason IS NOT NULL
