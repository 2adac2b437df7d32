WITH flips AS (
    FROM ({{capture_switches}})
    QUALIFY is_on <> lag(is_on, 1, false) OVER (PARTITION BY source_id ORDER BY changed_utime)
),
periods AS (
    SELECT source_id, changed_utime AS on_utime,
           lead(changed_utime) OVER (PARTITION BY source_id ORDER BY changed_utime) AS off_utime
    FROM flips
    QUALIFY is_on
)
SELECT p.*, count(DISTINCT seq) AS events, min(seq) AS first_seq, max(seq) AS last_seq
FROM periods p
LEFT JOIN statement_feed f
  ON f.source_id = p.source_id AND arrival_utime >= on_utime
 AND arrival_utime < coalesce(off_utime, 9223372036854775807)
GROUP BY ALL
