SELECT source_id, seq, arrival_utime, query_start_utime, connection_id, query FROM ({{feed_events}})
