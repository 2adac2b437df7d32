WITH cells AS (
    FROM (
        SELECT DISTINCT source_id, seq, NOT accepted AS event_rejected, query_start_utime,
               connection_id, warning_count, status, port,
               COLUMNS('^(rows|bytes|select|sort|created|read)_')
        FROM ({{checked_feed}})
    )
    UNPIVOT INCLUDE NULLS (
        raw_value FOR column_name IN (COLUMNS(* EXCLUDE (source_id, seq, event_rejected)))
    )
),
sized AS (
    SELECT *, CASE WHEN column_name IN ('status', 'port') THEN 65536
                   WHEN column_name = 'sort_rows' THEN NULL
                   WHEN regexp_matches(column_name, '^(warning|select|created|sort)_')
                   THEN 4294967296 END AS modulus
    FROM cells
)
SELECT source_id, seq, column_name,
       CASE WHEN raw_value IS NULL AND column_name = 'query_start_utime' THEN 'missing'
            WHEN raw_value < 0 THEN 'negative'
            WHEN raw_value >= modulus THEN 'wraps' END AS problem,
       raw_value,
       CASE WHEN raw_value >= modulus THEN raw_value % modulus END AS stored_value,
       event_rejected
FROM sized
WHERE problem IS NOT NULL
