WITH patterns AS (
    -- A lone backslash is doubled, so that it stands for itself.
    SELECT *, array_to_string(list_transform(regexp_extract_all(like_pattern, '(?s)\\[%_\\]|.'),
                  lambda token: if(token = '\', '\\', token)), '') AS strict
    FROM marker_patterns
)
SELECT pattern_id, like_pattern, count(query) AS matches,
       count(*) FILTER (digest_text <> '') AS with_digest,
       make_timestamp(epoch_us(max(event_time))) AS last_seen
FROM patterns LEFT JOIN statement_archive ON query LIKE strict ESCAPE '\'
GROUP BY ALL
