WITH RECURSIVE events AS ({{lock_events}}),
blocked AS (
    SELECT w.source_id, w.seq, arg_max(b.seq, (b.began, b.seq)) AS blocker_seq
    FROM events w
    JOIN events b ON b.source_id = w.source_id AND b."schema" = w."schema"
     AND b.connection_id <> w.connection_id AND b.began < w.began AND b.ended > w.began
    WHERE w.wait_micros >= 1000000 AND b.writes
    GROUP BY ALL
),
walk AS (
    SELECT *, blocker_seq AS reached, 1 AS steps FROM blocked
    UNION ALL
    SELECT w.source_id, w.seq, w.blocker_seq, b.blocker_seq, steps + 1
    FROM walk w JOIN blocked b ON b.source_id = w.source_id AND b.seq = w.reached
)
SELECT source_id, seq, blocker_seq, arg_max(reached, steps) AS root_seq, max(steps) AS depth
FROM walk
GROUP BY ALL
