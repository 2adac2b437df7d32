SELECT source_id, seq, arrival_utime
FROM ({{feed_events}}) e
WHERE NOT EXISTS (
    FROM flush_log f
    WHERE f.source_id = e.source_id AND ok AND archived > 0
      AND flush_utime BETWEEN e.arrival_utime AND e.arrival_utime + 5000000
)
