-- The valid changes of the enabled switch; of those at one moment, the last.
SELECT source_id, changed_utime, arg_max(length(setting_value) = 2, change_id) AS is_on
FROM setting_changes
WHERE setting_name = 'enabled' AND regexp_full_match(setting_value, '[oO]([nN]|[fF][fF])')
GROUP BY ALL
