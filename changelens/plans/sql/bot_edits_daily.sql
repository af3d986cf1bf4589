-- Events per wiki, UTC day and bot-flagged account.
WITH {parsed_events}
SELECT wiki, DATE '1970-01-01' + CAST("timestamp" // 86400 AS INTEGER) AS day, "user", count(*) AS events
FROM events
WHERE bot = true AND wiki IS NOT NULL AND "user" IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2, 3
