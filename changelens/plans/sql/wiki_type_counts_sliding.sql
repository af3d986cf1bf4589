-- Human events per wiki and type in 5-minute windows sliding every 10 s.
WITH {parsed_events},
human AS (
  SELECT (epoch_us(record_time) // 10000000) AS pane, wiki, type
  FROM events
  WHERE bot = false AND type IS NOT NULL AND type <> '142' AND wiki IS NOT NULL
)
SELECT to_timestamp((pane - k) * 10) AS window_start,
       to_timestamp((pane - k) * 10 + 300) AS window_end,
       wiki, type, count(*) AS count
FROM human, range(30) AS r(k)
GROUP BY 1, 2, 3, 4
