WITH visits AS (
    SELECT "user", client_ip, event_date, count(*) AS statements,
           count(*) FILTER (status <> 0) AS failed, sum(rows_sent)::BIGINT AS rows_sent
    FROM ({{timed_archive}})
    WHERE client_ip <> ''
    GROUP BY ALL
)
SELECT v."user", v.client_ip, v.event_date, count(DISTINCT p.client_ip) AS known_addresses,
       v.statements, v.failed, v.rows_sent
FROM visits v
JOIN visits p ON p."user" = v."user" AND v.event_date - p.event_date BETWEEN 1 AND 30
GROUP BY v."user", v.client_ip, v.event_date, v.statements, v.failed, v.rows_sent
HAVING NOT bool_or(p.client_ip = v.client_ip)
