WITH escaped AS (
    SELECT in_transaction, status,
           replace(replace(replace(regexp_replace(COLUMNS('^(user|query)$'),
               '[\\'']', '\\\0', 'g'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r') AS "\0"
    FROM statement_archive
)
SELECT concat_ws(chr(9), "user", in_transaction, status, query) AS line FROM escaped
