WITH spelled AS (
    SELECT '"' || array_to_string(list_transform(
               regexp_extract_all(
                   COLUMNS('^(user|client_ip|schema|sql.*|digest_.*|query|error_message)$'),
                   '(?s)[^"\\\x00-\x1f]+|.'),
               lambda piece: CASE
                   WHEN piece IN ('"', '\') THEN '\' || piece
                   WHEN piece = chr(10) THEN '\n'
                   WHEN piece = chr(13) THEN '\r'
                   WHEN piece = chr(9) THEN '\t'
                   WHEN piece < ' ' THEN printf('\u%04x', ord(piece))
                   ELSE piece END), '') || '"' AS "\0",
           COLUMNS('^(in_transaction|no_.*)$')::INTEGER,
           printf('%.6f', COLUMNS('^.*_secs$')) AS "\0",
           epoch_us(event_time) AS event_time, connection_id, warning_count, status, port,
           COLUMNS('^(rows|bytes|select|sort|created|read)_')
    FROM statement_archive
)
SELECT concat(
    '{"query":', query, ',"user":', "user", ',"client_ip":', client_ip, ',"schema":', "schema",
    ',"sql_command":', sql_command, ',"connection_id":', connection_id,
    ',"in_transaction":', in_transaction, ',"event_time":', event_time,
    ',"query_time_secs":', query_time_secs, ',"lock_time_secs":', lock_time_secs,
    ',"rows_sent":', rows_sent, ',"rows_examined":', rows_examined,
    ',"rows_affected":', rows_affected, ',"warning_count":', warning_count,
    ',"status":', status, ',"port":', port, ',"sqlstate":', sqlstate,
    ',"error_message":', error_message, ',"digest_text":', digest_text,
    ',"digest_hash":', digest_hash, ',"bytes_sent":', bytes_sent,
    ',"bytes_received":', bytes_received, ',"select_full_join":', select_full_join,
    ',"select_full_range_join":', select_full_range_join, ',"select_range":', select_range,
    ',"select_range_check":', select_range_check, ',"select_scan":', select_scan,
    ',"sort_merge_passes":', sort_merge_passes, ',"sort_range":', sort_range,
    ',"sort_rows":', sort_rows, ',"sort_scan":', sort_scan,
    ',"created_tmp_tables":', created_tmp_tables,
    ',"created_tmp_disk_tables":', created_tmp_disk_tables, ',"no_index_used":', no_index_used,
    ',"no_good_index_used":', no_good_index_used, ',"read_first":', read_first,
    ',"read_last":', read_last, ',"read_key":', read_key, ',"read_next":', read_next,
    ',"read_prev":', read_prev, ',"read_rnd":', read_rnd, ',"read_rnd_next":', read_rnd_next, '}'
) AS line
FROM spelled
