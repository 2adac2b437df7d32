WITH weekly AS (
    SELECT week_start, digest_hash, count(*) AS n, sum(micros)::BIGINT AS micros
    FROM ({{timed_archive}})
    GROUP BY ALL
),
shifted AS (SELECT * REPLACE (week_start + 7 AS week_start) FROM weekly),
changes AS (
    SELECT week_start, digest_hash, coalesce(w.n, 0) AS executions,
           coalesce(p.n, 0) AS previous_executions,
           coalesce(w.micros, 0) - coalesce(p.micros, 0) AS change_micros,
           if(p.n IS NULL, w.micros, (coalesce(w.n, 0) - p.n) * (p.micros / p.n)) AS volume_micros
    FROM weekly w FULL JOIN shifted p USING (week_start, digest_hash)
)
SELECT week_start,
       (row_number() OVER (
           PARTITION BY week_start ORDER BY abs(change_micros) DESC, digest_hash))::INTEGER AS rank,
       * EXCLUDE week_start
FROM changes
WHERE week_start IN (SELECT week_start FROM weekly INTERSECT SELECT week_start FROM shifted)
QUALIFY rank <= 10
