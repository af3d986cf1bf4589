-- Exact distinct human users and events per wiki and hour of event time.
WITH {parsed_events}
SELECT wiki, to_timestamp(("timestamp" // 3600) * 3600) AS hour_start, count(*) AS events, count(DISTINCT "user") AS editors
FROM events
WHERE bot = false AND type IS NOT NULL AND type <> '142' AND wiki IS NOT NULL AND "user" IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2
