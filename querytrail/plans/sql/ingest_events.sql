SELECT source_id, count(*) AS received, min(seq) AS first_seq, max(seq) AS last_seq
FROM statement_feed
GROUP BY ALL
