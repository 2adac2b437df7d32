WITH cells AS (
    FROM (SELECT DISTINCT * EXCLUDE (arrival_utime, digest_hash) FROM session_totals)
    UNPIVOT INCLUDE NULLS (
        total FOR counter IN (COLUMNS(* EXCLUDE (source_id, seq, connection_id)))
    )
),
steps AS (
    SELECT source_id, seq, connection_id, counter,
           CASE WHEN total >= lag(total IGNORE NULLS) OVER w
                THEN total - lag(total IGNORE NULLS) OVER w ELSE total END AS step
    FROM cells
    WINDOW w AS (PARTITION BY source_id, connection_id, counter ORDER BY seq)
)
FROM steps
PIVOT (max(step) FOR counter IN (
    'select_scan', 'sort_rows', 'created_tmp_tables', 'read_key', 'read_next', 'read_rnd_next'))
