-- The changes as typed, null as ''; of those to one setting at one moment, the last.
SELECT source_id, setting_name, changed_utime,
       arg_max(coalesce(setting_value, ''), change_id) AS setting_value
FROM setting_changes
GROUP BY ALL
