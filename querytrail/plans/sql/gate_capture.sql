SELECT e.source_id, seq, arrival_utime
FROM ({{feed_events}}) e
ASOF JOIN ({{capture_switches}}) s
  ON e.source_id = s.source_id AND e.arrival_utime >= s.changed_utime
WHERE is_on
