SELECT source_id, seq,
       CASE WHEN digest_hash <> '' THEN digest_hash
            WHEN digest_text <> '' THEN sha256(digest_text)
            ELSE '' END AS digest_hash
FROM ({{feed_events}})
