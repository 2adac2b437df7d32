-- An expression: query cut to max_bytes. One byte more is taken, then its whole character dropped.
CASE WHEN strlen(query) <= max_bytes THEN query
     ELSE decode(unhex(regexp_replace(
         left(hex(query), 2 * max_bytes + 2), '[0-7C-F].([89AB].)*$', '')))
END
