-- Share of bot-flagged events per wiki and UTC day, over all parsed events.
WITH {parsed_events}
SELECT wiki, DATE '1970-01-01' + CAST("timestamp" // 86400 AS INTEGER) AS day,
       count(*) AS events, count(*) FILTER (WHERE bot) AS bot_events,
       CAST(count(*) FILTER (WHERE bot) AS DOUBLE) / count(*) AS bot_share
FROM events
WHERE wiki IS NOT NULL AND "timestamp" IS NOT NULL AND bot IS NOT NULL
GROUP BY 1, 2
