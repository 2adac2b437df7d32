-- A select list: the 16-bit and 32-bit columns, wrapped to their width.
warning_count & 4294967295 AS warning_count,
(status & 65535)::INTEGER AS status,
(port & 65535)::INTEGER AS port,
select_full_join & 4294967295 AS select_full_join,
select_full_range_join & 4294967295 AS select_full_range_join,
select_range & 4294967295 AS select_range,
select_range_check & 4294967295 AS select_range_check,
select_scan & 4294967295 AS select_scan,
sort_merge_passes & 4294967295 AS sort_merge_passes,
sort_range & 4294967295 AS sort_range,
sort_scan & 4294967295 AS sort_scan,
created_tmp_tables & 4294967295 AS created_tmp_tables,
created_tmp_disk_tables & 4294967295 AS created_tmp_disk_tables
