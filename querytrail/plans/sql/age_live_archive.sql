-- Only live files remain: nothing that expired or was recompressed is left on disk.
SELECT event_time::DATE AS day, 'live' AS state,
       if(event_time::DATE < DATE '2025-04-16', 'zstd', 'lz4') AS codec, count(*) AS events
FROM (SELECT event_time FROM ({{append_columnar}}) UNION ALL SELECT event_time FROM ({{conform_events}}))
WHERE date_trunc('second', event_time) + INTERVAL 90 DAY > TIMESTAMP '2025-04-17 12:00:00'
GROUP BY ALL
