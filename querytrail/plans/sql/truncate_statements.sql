WITH limits AS (
    SELECT source_id, changed_utime, arg_max(try_cast(setting_value AS INTEGER), change_id) AS size
    FROM setting_changes
    WHERE setting_name = 'statement_max_bytes' AND regexp_full_match(setting_value, '[0-9]+')
      AND try_cast(setting_value AS INTEGER) <= 1048576
    GROUP BY ALL
),
limited AS (
    SELECT e.source_id, seq, coalesce(size, 4096) AS max_bytes, coalesce(query, '') AS query
    FROM ({{feed_events}}) e
    ASOF LEFT JOIN limits l ON e.source_id = l.source_id AND e.arrival_utime >= l.changed_utime
)
SELECT source_id, seq, max_bytes, {{query_within_max_bytes}} AS query,
       strlen(query) AS original_bytes, strlen(query) > max_bytes AS truncated
FROM limited
