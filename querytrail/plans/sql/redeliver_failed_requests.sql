WITH numbered AS (
    SELECT *, 4096 AS max_bytes,
           (row_number() OVER (PARTITION BY source_id ORDER BY seq) + 19) // 20 AS request_no
    FROM (SELECT DISTINCT source_id, seq, event_time, query FROM ({{fill_sentinels}}))
),
faults(digit, attempts, outcome, last_error, copies) AS (
    VALUES (2, 2, 'redelivered', '503', 1), (3, 3, 'redelivered', 'timeout', 1),
           (4, 4, 'pending', '400', 0)
)
SELECT source_id, seq, request_no, coalesce(attempts, 1) AS attempts,
       coalesce(outcome, 'delivered') AS outcome, coalesce(last_error, '') AS last_error,
       coalesce(copies, 1) AS copies, event_time, {{query_within_max_bytes}} AS query
FROM numbered LEFT JOIN faults ON digit = request_no % 10
