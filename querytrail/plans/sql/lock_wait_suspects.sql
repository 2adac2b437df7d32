WITH events AS ({{lock_events}}),
pairs AS (
    SELECT w.source_id, w.seq, w.wait_micros, s.seq AS other,
           if(s.seq IS NULL, NULL,
              least(s.ended, w.began + w.wait_micros) - greatest(s.began, w.began)) AS overlap
    FROM (FROM events WHERE wait_micros >= 1000000) w
    LEFT JOIN (FROM events WHERE writes) s
      ON s.source_id = w.source_id AND s."schema" = w."schema"
     AND s.connection_id <> w.connection_id
     AND s.began < w.began + w.wait_micros AND s.ended > w.began
)
SELECT source_id, seq, wait_micros, count(other) AS suspects,
       first(other ORDER BY overlap DESC, other) AS suspect_seq, max(overlap) AS overlap_micros
FROM pairs
GROUP BY ALL
