SELECT event_date, "schema", digest_hash, count(*) AS executions,
       count(*) FILTER (status <> 0) AS failed,
       sum(query_time_secs) AS total_secs, max(query_time_secs) AS max_secs
FROM (({{append_columnar}}) UNION ALL BY NAME ({{stream_to_archive}}))
GROUP BY ALL
