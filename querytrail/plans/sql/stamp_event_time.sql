SELECT source_id, seq, make_timestamp(query_start_utime) AS event_time FROM ({{feed_events}})
