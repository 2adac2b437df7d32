SELECT "schema", digest_hash, min(digest_text) AS digest_text, count(*) AS executions,
       count(*) FILTER (status <> 0) AS failed, count(*) FILTER (no_index_used) AS unindexed,
       sum(query_time_secs) AS total_secs, avg(query_time_secs) AS mean_secs,
       max(query_time_secs) AS max_secs, sum(lock_time_secs) AS lock_secs,
       sum(COLUMNS('^(rows_.*|warning_count)$'))::BIGINT AS "\0",
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM ({{append_columnar}})
GROUP BY "schema", digest_hash
