WITH valid AS (
    SELECT * REPLACE (coalesce(setting_value, '') AS setting_value)
    FROM setting_changes
    WHERE setting_name <> 'statement_max_bytes' OR regexp_full_match(setting_value, '[0-9]+')
      AND try_cast(setting_value AS INTEGER) <= 1048576
),
events AS (
    SELECT e.source_id, arrival_utime, query
    FROM ({{fill_sentinels}}) e
    ASOF JOIN ({{capture_switches}}) s
      ON e.source_id = s.source_id AND e.arrival_utime >= s.changed_utime
    WHERE is_on
),
-- A null moment stands for after all changes.
moments AS (SELECT source_id, arrival_utime AS moment FROM events UNION SELECT source_id, NULL FROM events),
in_force AS (
    SELECT source_id, moment, map(list(setting_name), list(setting_value)) AS own
    FROM (
        SELECT source_id, moment, setting_name,
               arg_max(setting_value, (changed_utime, change_id)) AS setting_value
        FROM moments JOIN valid USING (source_id)
        WHERE moment IS NULL OR changed_utime <= moment
        GROUP BY ALL
    )
    GROUP BY ALL
),
settings AS (
    SELECT source_id, moment, coalesce(own['statement_max_bytes']::INTEGER, 4096) AS max_bytes, {
        transport: CASE WHEN own['transport'] = 'http' THEN 'http' ELSE 'native' END,
        address: CASE WHEN own['transport'] = 'http' THEN coalesce(own['sink_url'], '')
                      ELSE coalesce(own['sink_host'], 'localhost') END,
        sink_database: coalesce(nullif(own['sink_database'], ''), 'default'),
        sink_table: coalesce(nullif(own['sink_table'], ''), 'events_raw'),
        sink_user: coalesce(own['sink_user'], 'default')
    } AS target
    FROM in_force
),
placed AS (
    SELECT e.source_id, query, a.max_bytes,
           CASE WHEN a.target.address <> '' THEN 'delivered'
                WHEN z.target.address <> '' THEN 'redelivered' ELSE 'pending' END AS outcome,
           unnest(CASE WHEN a.target.address <> '' THEN a.target ELSE z.target END)
    FROM events e
    JOIN settings a ON a.source_id = e.source_id AND a.moment = e.arrival_utime
    JOIN settings z ON z.source_id = e.source_id AND z.moment IS NULL
),
shipped AS (
    SELECT source_id, outcome, transport, address, sink_database, sink_table, sink_user,
           count(*) AS events, sum(strlen({{query_within_max_bytes}}))::BIGINT AS query_bytes
    FROM placed
    GROUP BY ALL
)
SELECT *, if(outcome = 'pending', 0, sum(events) OVER same_table)::BIGINT AS table_events,
       if(outcome = 'pending', 0, sum(query_bytes) OVER same_table)::BIGINT AS table_bytes
FROM shipped
WINDOW same_table AS (PARTITION BY transport, address, sink_database, sink_table)
