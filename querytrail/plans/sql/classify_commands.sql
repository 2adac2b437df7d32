WITH words AS (
    SELECT *, coalesce(sql_command, '') = '' AS derived,
           upper(regexp_extract(regexp_replace(coalesce(query, ''),
               '(?s)^(?:[\s\v(]|/\*.*?(?:\*/|$)|(?:#|-- )[^\n]*)*', ''), '^[A-Za-z]*')) AS word
    FROM ({{feed_events}})
)
SELECT source_id, seq,
       CASE WHEN NOT derived THEN sql_command WHEN word = 'WITH' THEN 'SELECT' ELSE word END
           AS sql_command,
       derived
FROM words
