SELECT source_id, date_trunc('minute', make_timestamp(query_start_utime)) AS window_start,
       count(*) AS statements, count(*) FILTER (status % 65536 <> 0) AS failed,
       coalesce(sum(query_time_secs), 0) AS total_secs,
       coalesce(max(query_time_secs), 0) AS max_secs,
       coalesce(sum(lock_time_secs), 0) AS lock_secs
FROM statement_feed
WHERE query_start_utime >= 0
GROUP BY ALL
