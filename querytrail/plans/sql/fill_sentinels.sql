SELECT source_id, seq, arrival_utime,
       make_timestamp(query_start_utime) AS event_time,
       coalesce(COLUMNS('^(user|client_ip|schema|sql_command)$'), ''),
       coalesce(connection_id, 0) AS connection_id,
       coalesce(in_transaction, false) AS in_transaction,
       coalesce(COLUMNS('^(.*_secs|rows_.*|warning_count|status)$'), 0),
       coalesce(COLUMNS('^(digest_.*|query|sqlstate|error_message)$'), ''),
       coalesce(COLUMNS('^(port$|bytes_|select_|sort_|created_)'), 0),
       coalesce(COLUMNS('^no_'), false),
       coalesce(COLUMNS('^read_'), 0)
FROM ({{checked_feed}})
WHERE accepted
