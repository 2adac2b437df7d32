SELECT request_id, first(request_id) OVER w AS original_id,
       (row_number() OVER w - 1)::INTEGER AS copy_no,
       epoch_us(received_at) - epoch_us(first(received_at) OVER w) AS delay_micros,
       len(regexp_extract_all(body, '[^\n]+')) AS line_count
FROM http_posts
WHERE body <> ''
WINDOW w AS (PARTITION BY source_id, body ORDER BY received_at, request_id)
QUALIFY copy_no > 0
