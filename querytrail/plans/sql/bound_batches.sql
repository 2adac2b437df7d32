SELECT source_id,
       row_number() OVER (PARTITION BY source_id ORDER BY interval_utime, min(seq)) AS batch_no,
       interval_utime, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS events,
       coalesce(sum(strlen(query)), 0)::BIGINT AS query_bytes,
       CASE WHEN count(*) = 10 THEN 'size' ELSE 'interval' END AS closed_by
FROM ({{interval_places}})
GROUP BY source_id, interval_utime, place // 10
