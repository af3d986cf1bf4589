-- Pages with at least five human edits in one 10-minute window of event time.
WITH {parsed_events}
SELECT wiki, title, to_timestamp(("timestamp" // 600) * 600) AS window_start,
       count(*) AS edits, count(DISTINCT "user") AS editors
FROM events
WHERE bot = false AND type = 'edit' AND wiki IS NOT NULL AND title IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) >= 5
