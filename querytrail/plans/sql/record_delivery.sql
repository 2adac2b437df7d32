SELECT 'native' AS transport, 1 AS attempt, count(*) AS captured,
       count(*) FILTER (NOT accepted) AS rejected, 0::BIGINT AS dropped, 0::BIGINT AS pending,
       count(*) FILTER (accepted) AS archived, true AS ok
FROM ({{checked_feed}})
