WITH shapes AS (
    SELECT event_date, digest_hash, count(*) AS executions, sum(micros)::BIGINT AS total_micros
    FROM ({{timed_archive}})
    GROUP BY ALL
)
SELECT event_date, (row_number() OVER ranked)::INTEGER AS rank, digest_hash, executions,
       total_micros, total_micros / nullif(sum(total_micros) OVER whole_day, 0) AS share,
       sum(total_micros) OVER ranked / nullif(sum(total_micros) OVER whole_day, 0) AS running_share
FROM shapes
WINDOW whole_day AS (PARTITION BY event_date),
       ranked AS (PARTITION BY event_date ORDER BY total_micros DESC, digest_hash)
QUALIFY rank <= 10
