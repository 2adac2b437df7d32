-- The days after recompression, without the number and size of their files.
SELECT event_date, CASE WHEN event_date <= DATE '2025-04-12' THEN 'zstd' ELSE 'lz4' END AS codec,
       count(*) AS events, sum(strlen(query))::BIGINT AS query_bytes,
       sum(rows_examined)::BIGINT AS rows_examined
FROM ({{timed_archive}})
GROUP BY ALL
