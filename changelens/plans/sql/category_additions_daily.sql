-- Categorization events per wiki, UTC day and category page.
WITH {parsed_events}
SELECT wiki, DATE '1970-01-01' + CAST("timestamp" // 86400 AS INTEGER) AS day, title, count(*) AS events
FROM events
WHERE type = 'categorize' AND wiki IS NOT NULL AND title IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2, 3
