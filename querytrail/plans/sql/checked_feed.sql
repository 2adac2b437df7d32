-- Every feed row, and whether the archive can take it.
SELECT *,
       query_start_utime IS NOT NULL AND list_min([
           query_start_utime, connection_id, rows_sent, rows_examined, rows_affected,
           warning_count, status, port, bytes_sent, bytes_received, select_full_join,
           select_full_range_join, select_range, select_range_check, select_scan,
           sort_merge_passes, sort_range, sort_rows, sort_scan, created_tmp_tables,
           created_tmp_disk_tables, read_first, read_last, read_key, read_next, read_prev,
           read_rnd, read_rnd_next
       ]) >= 0 AS accepted
FROM statement_feed
