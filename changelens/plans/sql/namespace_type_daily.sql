-- Events of all users per wiki, namespace, type and UTC day.
WITH {parsed_events}
SELECT wiki, namespace, type, DATE '1970-01-01' + CAST("timestamp" // 86400 AS INTEGER) AS day, count(*) AS events
FROM events
WHERE wiki IS NOT NULL AND namespace IS NOT NULL AND type IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2, 3, 4
