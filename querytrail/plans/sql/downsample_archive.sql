SELECT event_time, connection_id, client_ip, port, digest_hash, query_time_secs,
       CASE WHEN status <> 0 THEN 'failed'
            WHEN query_time_secs >= 1 THEN 'slow'
            WHEN sha256(concat_ws('|', connection_id, client_ip, port)) LIKE '0%' THEN 'sampled'
       END AS reason,
       CASE WHEN reason = 'sampled' THEN 16 ELSE 1 END AS weight
FROM ({{append_columnar}})
WHERE reason IS NOT NULL
