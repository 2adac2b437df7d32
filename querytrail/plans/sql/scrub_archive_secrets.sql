SELECT make_timestamp(utime) AS event_time, connection_id, "user",
       regexp_replace(query, {{password_pattern}}, '\1<secret>', 'g') AS query
FROM ({{timed_archive}})
WHERE regexp_matches(query, {{password_pattern}})
