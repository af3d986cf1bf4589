-- Top-level payload keys outside the 18 schema names, per UTC day of record time.
WITH {parsed_events},
k AS (
  SELECT DATE '1970-01-01' + CAST(epoch_us(record_time) // 86400000000 AS INTEGER) AS day, unnest(list_distinct(json_keys(j))) AS field
  FROM events WHERE is_obj
)
SELECT day, field, count(*) AS payloads FROM k
WHERE field NOT IN ('bot', 'comment', 'id', 'length', 'meta', 'minor', 'namespace', 'parsedcomment', 'patrolled',
                    'revision', 'server_name', 'server_script_path', 'server_url', 'timestamp', 'title', 'type', 'user', 'wiki')
GROUP BY 1, 2
