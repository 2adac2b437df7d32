WITH known(setting_name, fallback, low, high) AS (VALUES
    ('enabled', 'OFF', NULL, NULL),
    ('transport', 'native', NULL, NULL),
    ('sink_database', 'default', NULL, NULL),
    ('sink_table', 'events_raw', NULL, NULL),
    ('sink_user', 'default', NULL, NULL),
    ('sink_password', '', NULL, NULL),
    ('sink_host', 'localhost', NULL, NULL),
    ('sink_port', '9000', 1, 65535),
    ('compression', '1', 0, 2),
    ('sink_url', '', NULL, NULL),
    ('http_timeout_secs', '10', 1, 300),
    ('queue_capacity', '100000', 1000, 100000000),
    ('batch_max', '10000', 1, 1000000),
    ('flush_interval_ms', '1000', 10, 3600000),
    ('statement_max_bytes', '4096', 0, 1048576)
),
validated AS (
    SELECT *, CASE
        WHEN low IS NOT NULL THEN
            CASE WHEN regexp_full_match(setting_value, '[0-9]+')
                  AND try_cast(setting_value AS BIGINT) BETWEEN low AND high
                 THEN try_cast(setting_value AS BIGINT)::VARCHAR END
        WHEN setting_name = 'enabled' THEN
            CASE WHEN regexp_full_match(setting_value, '[oO]([nN]|[fF][fF])')
                 THEN upper(setting_value) END
        WHEN setting_name = 'sink_password' AND setting_value <> '' THEN '***'
        ELSE coalesce(setting_value, '') END AS printed
    FROM setting_changes JOIN known USING (setting_name)
)
SELECT s.source_id, s.setting_name,
       coalesce(arg_max(printed, (changed_utime, change_id)), s.fallback) AS setting_value,
       max(changed_utime) FILTER (printed IS NOT NULL) AS changed_utime,
       count(change_id) FILTER (printed IS NULL) AS rejected
FROM (FROM (SELECT DISTINCT source_id FROM setting_changes), known) s
LEFT JOIN validated j ON j.source_id = s.source_id AND j.setting_name = s.setting_name
GROUP BY s.source_id, s.setting_name, s.fallback
