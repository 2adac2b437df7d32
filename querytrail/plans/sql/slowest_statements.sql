SELECT digest_hash,
       (row_number() OVER (PARTITION BY digest_hash ORDER BY query_time_secs DESC, event_time,
           connection_id, rows_examined, "user", query))::INTEGER AS rank,
       query_time_secs, event_time, connection_id, rows_examined, "user", query
FROM ({{append_columnar}})
WHERE digest_hash <> ''
QUALIFY rank <= 3
