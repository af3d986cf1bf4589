-- Sessions per wiki and human user: runs of event times with gaps of at most 1800 s.
WITH {parsed_events},
h AS (
  SELECT wiki, "user", "timestamp" AS t FROM events
  WHERE bot = false AND type IS NOT NULL AND type <> '142' AND wiki IS NOT NULL AND "user" IS NOT NULL AND "timestamp" IS NOT NULL
),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY wiki, "user" ORDER BY t) <= 1800 THEN 0 ELSE 1 END AS starts FROM h),
s AS (SELECT *, sum(starts) OVER (PARTITION BY wiki, "user" ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT wiki, "user", to_timestamp(min(t)) AS session_start, to_timestamp(max(t)) AS session_end, count(*) AS events
FROM s GROUP BY wiki, "user", sid
