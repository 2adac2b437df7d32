SELECT event_time, query, digest_text <> '' AS digest_present
FROM ({{append_columnar}})
WHERE query LIKE '%marker%'
