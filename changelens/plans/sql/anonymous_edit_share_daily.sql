-- Share of human events by users shown as IPv4 or IPv6 addresses, per wiki and UTC day.
WITH {parsed_events},
h AS (
  SELECT wiki, DATE '1970-01-01' + CAST("timestamp" // 86400 AS INTEGER) AS day,
         regexp_full_match("user", '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}|(([0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|([0-9A-Fa-f]{1,4}:){1,7}:|([0-9A-Fa-f]{1,4}:){1,6}:[0-9A-Fa-f]{1,4}|([0-9A-Fa-f]{1,4}:){1,5}(:[0-9A-Fa-f]{1,4}){1,2}|([0-9A-Fa-f]{1,4}:){1,4}(:[0-9A-Fa-f]{1,4}){1,3}|([0-9A-Fa-f]{1,4}:){1,3}(:[0-9A-Fa-f]{1,4}){1,4}|([0-9A-Fa-f]{1,4}:){1,2}(:[0-9A-Fa-f]{1,4}){1,5}|[0-9A-Fa-f]{1,4}:(:[0-9A-Fa-f]{1,4}){1,6}|:((:[0-9A-Fa-f]{1,4}){1,7}|:)))') AS anon
  FROM events
  WHERE bot = false AND type IS NOT NULL AND type <> '142' AND wiki IS NOT NULL AND "user" IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT wiki, day, count(*) AS events, count(*) FILTER (WHERE anon) AS anonymous_events,
       CAST(count(*) FILTER (WHERE anon) AS DOUBLE) / count(*) AS anonymous_share
FROM h
GROUP BY 1, 2
