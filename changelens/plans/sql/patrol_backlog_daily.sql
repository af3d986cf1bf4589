-- Human edits and creations awaiting patrol per wiki and UTC day.
WITH {parsed_events}
SELECT wiki, DATE '1970-01-01' + CAST("timestamp" // 86400 AS INTEGER) AS day,
       count(*) AS patrollable, count(*) FILTER (WHERE NOT patrolled) AS unpatrolled,
       CAST(count(*) FILTER (WHERE NOT patrolled) AS DOUBLE) / count(*) AS unpatrolled_share
FROM events
WHERE bot = false AND type IN ('edit', 'new') AND wiki IS NOT NULL AND "timestamp" IS NOT NULL AND patrolled IS NOT NULL
GROUP BY 1, 2
