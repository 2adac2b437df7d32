-- Per basket, the frequent sets that extend those of "smaller" by one hash of "ones".
SELECT basket, s.digest_hashes || ',' || o.last_hash AS digest_hashes, o.last_hash,
       s.set_size + 1 AS set_size, s.baskets,
       count(*) OVER same_set AS connections
FROM smaller s JOIN ones o USING (basket)
WHERE o.last_hash > s.last_hash
WINDOW same_set AS (PARTITION BY s.digest_hashes, o.last_hash)
QUALIFY count(*) OVER same_set >= greatest(3, s.baskets / 200)
