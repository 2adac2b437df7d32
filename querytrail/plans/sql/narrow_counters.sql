SELECT source_id, seq, {{wrapped_columns}} FROM ({{feed_events}})
