SELECT week_start, digest_hash, count(*) AS executions, count(*) FILTER (spills) AS spilled,
       sum(sort_rows)::BIGINT AS sort_rows,
       sum(COLUMNS('^(sort_merge_passes|created_.*)$'))::BIGINT AS "\0",
       avg(query_time_secs) FILTER (spills) AS spilled_mean_secs,
       avg(query_time_secs) FILTER (NOT spills) AS other_mean_secs
FROM (SELECT *, sort_merge_passes + created_tmp_disk_tables > 0 AS spills FROM ({{timed_archive}}))
GROUP BY week_start, digest_hash
HAVING bool_or(spills)
