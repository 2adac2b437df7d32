SELECT source_id, seq,
       regexp_replace(coalesce(query, ''), {{password_pattern}}, '\1<secret>', 'g') AS query,
       len(regexp_extract_all(coalesce(query, ''), {{password_pattern}}))::INTEGER AS secrets
FROM ({{feed_events}})
