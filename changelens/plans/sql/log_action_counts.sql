-- Logged actions per wiki, log type and action from fields outside the schema.
WITH {parsed_events}
SELECT wiki, json_extract_string(j, '$.log_type') AS log_type, json_extract_string(j, '$.log_action') AS log_action, count(*) AS events
FROM events
WHERE is_obj AND type = 'log' AND json_type(j, '$.type') = 'VARCHAR' AND wiki IS NOT NULL
  AND json_extract_string(j, '$.log_type') IS NOT NULL AND json_extract_string(j, '$.log_action') IS NOT NULL
GROUP BY 1, 2, 3
