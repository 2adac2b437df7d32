WITH buckets AS (
    SELECT (1::BIGINT << power) // 2 AS low_micros, 1::BIGINT << power AS high_micros
    FROM range(63) powers(power)
)
SELECT "schema", sql_command, low_micros, high_micros, count(*) AS statements,
       sum(count(*)) OVER (PARTITION BY "schema", sql_command ORDER BY low_micros)
           / sum(count(*)) OVER (PARTITION BY "schema", sql_command) AS cumulative_share
FROM ({{timed_archive}}) JOIN buckets ON micros >= low_micros AND micros < high_micros
GROUP BY "schema", sql_command, low_micros, high_micros
