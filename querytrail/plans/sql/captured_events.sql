-- The accepted feed rows as they go over the wire: text cut, integers not yet wrapped.
SELECT * EXCLUDE (source_id, seq, arrival_utime, max_bytes)
         REPLACE ({{query_within_max_bytes}} AS query)
FROM (SELECT *, 4096 AS max_bytes FROM ({{fill_sentinels}}))
