WITH changes AS ({{typed_changes}}),
routed AS (
    SELECT e.source_id, accepted,
           CASE WHEN t.setting_value = 'http' THEN 'http' ELSE 'native' END AS transport,
           CASE WHEN t.setting_value = 'http' THEN coalesce(u.setting_value, '')
                ELSE coalesce(h.setting_value, 'localhost') END AS address
    FROM ({{checked_feed}}) e
    ASOF JOIN ({{capture_switches}}) s
      ON e.source_id = s.source_id AND e.arrival_utime >= s.changed_utime
    ASOF LEFT JOIN (FROM changes WHERE setting_name = 'transport') t
      ON e.source_id = t.source_id AND e.arrival_utime >= t.changed_utime
    ASOF LEFT JOIN (FROM changes WHERE setting_name = 'sink_url') u
      ON e.source_id = u.source_id AND e.arrival_utime >= u.changed_utime
    ASOF LEFT JOIN (FROM changes WHERE setting_name = 'sink_host') h
      ON e.source_id = h.source_id AND e.arrival_utime >= h.changed_utime
    WHERE is_on
)
SELECT source_id, transport, count(*) AS captured,
       count(*) FILTER (NOT accepted) AS rejected,
       count(*) FILTER (accepted AND address = '') AS pending,
       count(*) FILTER (accepted AND address <> '') AS archived
FROM routed
GROUP BY ALL
