WITH real_changes AS (
    FROM ({{typed_changes}})
    WHERE setting_name <> 'sink_password'
    QUALIFY setting_value IS DISTINCT FROM
        lag(setting_value) OVER (PARTITION BY source_id, setting_name ORDER BY changed_utime)
)
SELECT source_id, setting_name, (row_number() OVER w)::INTEGER AS version, setting_value,
       changed_utime AS from_utime, lead(changed_utime) OVER w AS to_utime
FROM real_changes
WINDOW w AS (PARTITION BY source_id, setting_name ORDER BY changed_utime)
