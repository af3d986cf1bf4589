-- Per wiki and UTC day of event time: events, human and bot events, distinct human users, human edits and creations.
WITH {parsed_events},
e AS (
  SELECT *, coalesce(bot = false AND type IS NOT NULL AND type <> '142', false) AS human
  FROM events WHERE wiki IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT wiki, DATE '1970-01-01' + CAST("timestamp" // 86400 AS INTEGER) AS day,
       count(*) AS events, count(*) FILTER (WHERE human) AS human_events, count(*) FILTER (WHERE bot) AS bot_events,
       count(DISTINCT "user") FILTER (WHERE human) AS human_editors,
       count(*) FILTER (WHERE human AND type = 'edit') AS human_edits,
       count(*) FILTER (WHERE human AND type = 'new') AS human_creations
FROM e GROUP BY 1, 2
