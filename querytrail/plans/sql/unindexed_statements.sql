WITH shapes AS (
    SELECT "schema", digest_hash, count(*) AS executions,
           count(*) FILTER (no_index_used OR no_good_index_used
                            OR select_full_join + select_range_check > 0) AS unindexed,
           sum(read_rnd_next)::BIGINT AS scan_reads,
           sum(read_first + read_last + read_key + read_next + read_prev)::BIGINT AS index_reads,
           sum(rows_examined) / nullif(sum(rows_sent + rows_affected), 0) AS examined_per_row
    FROM statement_archive
    WHERE digest_hash <> ''
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY "schema" ORDER BY scan_reads DESC, digest_hash))::INTEGER
           AS rank
FROM shapes
WHERE unindexed > 0
