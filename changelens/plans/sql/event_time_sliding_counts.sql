-- Human events per type in 5-minute windows sliding every 10 s on event time.
WITH {parsed_events},
human AS (
  SELECT "timestamp" // 10 AS pane, type
  FROM events
  WHERE bot = false AND type IS NOT NULL AND type <> '142' AND "timestamp" IS NOT NULL
)
SELECT to_timestamp((pane - k) * 10) AS window_start,
       to_timestamp((pane - k) * 10 + 300) AS window_end,
       type, count(*) AS count
FROM human, range(30) AS r(k)
GROUP BY 1, 2, 3
