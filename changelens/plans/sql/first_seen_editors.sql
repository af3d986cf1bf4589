-- Human users seen for the first time per wiki and UTC day of their first event.
WITH {parsed_events},
firsts AS (
  SELECT wiki, "user", min("timestamp") AS t
  FROM events
  WHERE bot = false AND type IS NOT NULL AND type <> '142' AND wiki IS NOT NULL AND "user" IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY 1, 2
)
SELECT wiki, DATE '1970-01-01' + CAST(t // 86400 AS INTEGER) AS day, count(*) AS new_editors
FROM firsts
GROUP BY 1, 2
