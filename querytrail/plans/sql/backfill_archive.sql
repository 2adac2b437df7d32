SELECT event_date, count(*) AS events, count(*) FILTER (status <> 0) AS failed,
       sum(warning_count)::BIGINT AS warnings, sum(strlen(query))::BIGINT AS query_bytes,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM (({{append_columnar}}) UNION ALL BY NAME ({{stream_to_archive}}))
GROUP BY ALL
