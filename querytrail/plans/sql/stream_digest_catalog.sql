SELECT digest_hash, coalesce(min(nullif(digest_text, '')), '') AS digest_text,
       count(*) AS executions, make_timestamp(min(utime)) AS first_seen,
       make_timestamp(max(utime)) AS last_seen, bool_and(from_feed) AS is_new
FROM (
    SELECT digest_hash, digest_text, epoch_us(event_time) AS utime, false AS from_feed
    FROM statement_archive
    UNION ALL
    SELECT digest_hash, digest_text, query_start_utime, true
    FROM statement_feed
    WHERE query_start_utime >= 0
)
WHERE digest_hash <> ''
GROUP BY digest_hash
