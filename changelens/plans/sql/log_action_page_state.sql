-- Each logged action with the state of its page just before.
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
spans AS (SELECT *, lead(t) OVER (PARTITION BY wiki, title ORDER BY t) AS until FROM used),
actions AS (
  SELECT meta.id AS meta_id, wiki, title, "timestamp" AS moment,
    CASE WHEN json_type(j, '$.log_type') = 'VARCHAR' THEN json_extract_string(j, '$.log_type') END AS log_type,
    CASE WHEN json_type(j, '$.log_action') = 'VARCHAR' THEN json_extract_string(j, '$.log_action') END AS log_action
  FROM events
  WHERE type = 'log' AND meta.id IS NOT NULL AND wiki IS NOT NULL AND title IS NOT NULL AND "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY meta.id ORDER BY record_time, "partition", "offset") = 1
)
SELECT meta_id, a.wiki, a.title, to_timestamp(moment) AS action_time, log_type, log_action,
  to_timestamp(s.t) AS state_since, s."user" AS last_user, s.rev AS revision, s.size AS bytes
FROM actions a LEFT JOIN spans s
  ON s.wiki = a.wiki AND s.title = a.title AND NOT s.deleted AND s.t < moment AND (s.until IS NULL OR s.until >= moment)
