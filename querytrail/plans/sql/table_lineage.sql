WITH RECURSIVE feeds AS (
    SELECT DISTINCT unnest(mentioned[2:]) AS upstream, mentioned[1] AS downstream
    FROM ({{statement_tables}})
    WHERE sql_command IN ('INSERT', 'REPLACE')
),
paths AS (
    SELECT *, 1 AS hops FROM feeds
    UNION
    SELECT p.upstream, f.downstream, hops + 1
    FROM paths p JOIN feeds f ON f.upstream = p.downstream AND f.upstream <> f.downstream
    WHERE hops < (SELECT count(DISTINCT downstream) FROM feeds)
)
SELECT upstream, downstream, min(hops) AS hops FROM paths WHERE upstream <> downstream GROUP BY ALL
