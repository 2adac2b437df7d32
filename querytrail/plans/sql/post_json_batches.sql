SELECT {{insert_url}} AS url, true AS ok,
       count(*) AS lines, sum(strlen(line) + 1)::BIGINT AS body_bytes
FROM ({{export_json_lines}})
HAVING count(*) > 0
