-- Human change events per type over the whole topic.
WITH {parsed_events}
SELECT type, count(*) AS count
FROM events
WHERE bot = false AND type IS NOT NULL AND type <> '142'
GROUP BY type
