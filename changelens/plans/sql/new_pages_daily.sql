-- Pages created by humans per wiki, UTC day and namespace.
WITH {parsed_events}
SELECT wiki, DATE '1970-01-01' + CAST("timestamp" // 86400 AS INTEGER) AS day, namespace,
       count(*) AS creations, count(DISTINCT title) AS distinct_titles
FROM events
WHERE bot = false AND type = 'new' AND wiki IS NOT NULL AND namespace IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2, 3
