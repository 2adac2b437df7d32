SELECT event_time, "user", in_transaction, status, query, digest_text <> '' AS digest_present
FROM ({{append_columnar}})
WHERE query LIKE '%JOIN%WHERE%'
  AND event_time >= TIMESTAMP '2025-01-20 06:30:00' AND event_time < TIMESTAMP '2025-03-31 18:00:00'
