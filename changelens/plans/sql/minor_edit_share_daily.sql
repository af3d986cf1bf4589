-- Share of human edits marked minor per wiki and UTC day.
WITH {parsed_events}
SELECT wiki, DATE '1970-01-01' + CAST("timestamp" // 86400 AS INTEGER) AS day,
       count(*) AS edits, count(*) FILTER (WHERE minor) AS minor_edits,
       CAST(count(*) FILTER (WHERE minor) AS DOUBLE) / count(*) AS minor_share
FROM events
WHERE bot = false AND type = 'edit' AND wiki IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2
