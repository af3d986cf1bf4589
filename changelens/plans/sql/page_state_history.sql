-- Every state of each page with the time span in which it held.
WITH {parsed_events},
changes AS (
  SELECT wiki, title, "timestamp" AS t, revision."new" AS rev, meta.id AS mid, record_time, "partition", "offset", "user", length."new" AS size,
    type = 'log' AS deleted
  FROM events
  WHERE wiki IS NOT NULL AND title IS NOT NULL AND "timestamp" IS NOT NULL AND (type IN ('edit', 'new')
    OR (type = 'log' AND json_extract_string(j, '$.log_type') = 'delete' AND json_extract_string(j, '$.log_action') = 'delete'))
),
used AS (
  SELECT * FROM changes
  QUALIFY row_number() OVER (PARTITION BY wiki, title, t ORDER BY rev DESC NULLS LAST, mid DESC NULLS LAST,
    record_time DESC, "partition" DESC, "offset" DESC) = 1
),
spans AS (SELECT *, lead(t) OVER (PARTITION BY wiki, title ORDER BY t) AS until FROM used)
SELECT wiki, title, to_timestamp(t) AS valid_from, to_timestamp(until) AS valid_to, "user" AS last_user, rev AS revision, size AS bytes
FROM spans WHERE NOT deleted
