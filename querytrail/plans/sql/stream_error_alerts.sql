SELECT coalesce("schema", '') AS "schema",
       make_timestamp((query_start_utime // 300000000 - back) * 300000000) AS window_start,
       count(*) AS statements, count(*) FILTER (status % 65536 <> 0) AS failures
FROM (SELECT *, unnest([0, 1]) AS back FROM ({{feed_events}}))
WHERE query_start_utime >= 0
GROUP BY 1, 2
HAVING failures >= 3 AND failures * 5 >= statements
