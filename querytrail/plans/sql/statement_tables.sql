-- The successful statements, each with the list of tables that it refers to.
SELECT *, list_transform(
    regexp_extract_all(digest_text,
        '(?:^UPDATE | FROM | JOIN | INTO )(`[^`]+`(?: \. `[^`]+`)?)', 1),
    lambda mention: CASE WHEN split_part(mention, '`', 4) = ''
        THEN "schema" || '.' || split_part(mention, '`', 2)
        ELSE split_part(mention, '`', 2) || '.' || split_part(mention, '`', 4) END
) AS mentioned
FROM ({{append_columnar}})
WHERE status = 0
