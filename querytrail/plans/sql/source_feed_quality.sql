WITH events AS (
    SELECT source_id, seq, arrival_utime, digest_text, query, count(*) AS copies,
           CASE WHEN query_start_utime >= 0 THEN query_start_utime END AS began
    FROM statement_feed
    GROUP BY ALL
)
SELECT source_id, count(*) AS events, sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (coalesce(digest_text, '') = '') AS no_digest,
       count(*) FILTER (strlen(query) > 4096) AS over_limit,
       count(*) FILTER (began IS NULL) AS undated,
       count(*) FILTER (began < latest) AS out_of_order,
       count(*) FILTER (arrival_utime // 86400000000 > began // 86400000000) AS next_day,
       max(arrival_utime - began) AS max_delay_micros
FROM (SELECT *, max(began) OVER (PARTITION BY source_id ORDER BY seq) AS latest FROM events)
GROUP BY ALL
