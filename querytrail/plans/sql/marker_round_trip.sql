SELECT unnest(['native', 'http']) AS transport, event_time, "user", in_transaction, status, query,
       digest_text <> '' AS digest_present
FROM ({{conform_events}})
WHERE query LIKE '%canary_marker%'
