WITH servers AS (
    SELECT source_id, sum(events)::BIGINT AS captured,
           sum(if(outcome = 'delivered', events, 0))::BIGINT AS flushed,
           sum(if(outcome <> 'pending', events, 0))::BIGINT AS redelivered,
           0::BIGINT AS landed
    FROM ({{stream_to_own_targets}})
    GROUP BY ALL
)
SELECT phase, source_id, captured AS events_captured, archived AS events_archived,
       captured - archived AS queue_depth
FROM servers UNPIVOT (archived FOR phase IN (landed, flushed, redelivered))
