SELECT * REPLACE ({{wrapped_columns}}) FROM ({{captured_events}})
