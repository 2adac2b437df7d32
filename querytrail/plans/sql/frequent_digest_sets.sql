WITH held AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY connection_id, client_ip, port) AS basket,
           digest_hash
    FROM statement_archive
    WHERE digest_hash <> ''
),
ones AS (
    SELECT basket, digest_hash AS digest_hashes, digest_hash AS last_hash, 1 AS set_size,
           max(basket) OVER () AS baskets, count(*) OVER (PARTITION BY digest_hash) AS connections
    FROM held
    QUALIFY connections >= 3 AND connections * 200 >= baskets
),
twos AS (WITH smaller AS (FROM ones) {{next_larger_sets}}),
threes AS (WITH smaller AS (FROM twos) {{next_larger_sets}}),
fours AS (WITH smaller AS (FROM threes) {{next_larger_sets}})
SELECT DISTINCT digest_hashes, set_size, connections, connections / baskets AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
