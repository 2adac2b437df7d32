WITH weeks AS (
    SELECT digest_hash, week_start, count(*) AS executions,
           list_sort(list(micros))[(count(*) + 1) // 2] AS median_micros,
           avg(rows_examined) AS mean_examined
    FROM ({{timed_archive}})
    WHERE status = 0 AND digest_hash <> ''
    GROUP BY digest_hash, week_start
    HAVING count(*) >= 3
)
SELECT w.*, p.executions AS previous_executions, p.median_micros AS previous_median_micros,
       p.mean_examined AS previous_mean_examined
FROM weeks w JOIN weeks p ON p.digest_hash = w.digest_hash AND p.week_start = w.week_start - 7
WHERE p.median_micros > 0 AND w.median_micros >= 2 * p.median_micros
