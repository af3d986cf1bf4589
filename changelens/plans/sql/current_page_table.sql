-- State of each page after its latest change, unless that is a deletion.
WITH {parsed_events},
changes AS (
  SELECT wiki, title, "timestamp" AS t, revision."new" AS rev, meta.id AS mid, record_time, "partition", "offset", "user", length."new" AS size,
    type = 'log' AS deleted
  FROM events
  WHERE wiki IS NOT NULL AND title IS NOT NULL AND "timestamp" IS NOT NULL AND (type IN ('edit', 'new')
    OR (type = 'log' AND json_extract_string(j, '$.log_type') = 'delete' AND json_extract_string(j, '$.log_action') = 'delete'))
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY wiki, title ORDER BY t DESC, rev DESC NULLS LAST, mid DESC NULLS LAST,
    record_time DESC, "partition" DESC, "offset" DESC) AS place
  FROM changes
)
SELECT wiki, title, to_timestamp(t) AS last_change, "user" AS last_user, rev AS revision, size AS bytes
FROM ranked
WHERE place = 1 AND NOT deleted
