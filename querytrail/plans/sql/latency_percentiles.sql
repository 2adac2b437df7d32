SELECT digest_hash, n AS executions, sorted[(50 * n + 99) // 100] AS p50_secs,
       sorted[(95 * n + 99) // 100] AS p95_secs, sorted[(99 * n + 99) // 100] AS p99_secs,
       sorted[n] AS max_secs
FROM (
    SELECT digest_hash, count(*) AS n, list_sort(list(query_time_secs)) AS sorted
    FROM statement_archive
    WHERE status = 0
    GROUP BY ALL
)
