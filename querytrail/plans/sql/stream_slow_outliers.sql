SELECT source_id, seq, digest_hash, query_time_secs, p99_secs AS baseline_secs
FROM ({{feed_events}}) JOIN ({{latency_percentiles}}) USING (digest_hash)
WHERE digest_hash <> '' AND executions >= 20 AND query_time_secs > p99_secs
