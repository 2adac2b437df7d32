WITH produced AS (
    SELECT source_id, make_timestamp(arrival_utime)::DATE AS activity_date,
           count(DISTINCT seq) AS fed
    FROM statement_feed
    GROUP BY ALL
),
booked AS (
    SELECT source_id, make_timestamp(first_flush_utime)::DATE AS activity_date,
           sum(COLUMNS('^(captured|archived|dropped|pending)$'))::BIGINT AS "\0"
    FROM ({{upsert_delivery_ledger}})
    GROUP BY ALL
)
SELECT *, fed - captured AS unaccounted, archived = fed AS complete
FROM (
    SELECT source_id, activity_date,
           coalesce(COLUMNS('^(fed|captured|archived|dropped|pending)$'), 0)
    FROM produced FULL JOIN booked USING (source_id, activity_date)
)
