-- Human events per type in 5-minute windows sliding every 10 s on record time:
-- each record is counted in the 30 windows whose start is one of the 30
-- multiples of 10 s at or before its 10-second pane.
WITH {parsed_events},
human AS (
  SELECT (epoch_us(record_time) // 10000000) AS pane, type
  FROM events
  WHERE bot = false AND type IS NOT NULL AND type <> '142'
)
SELECT to_timestamp((pane - k) * 10) AS window_start,
       to_timestamp((pane - k) * 10 + 300) AS window_end,
       type, count(*) AS count
FROM human, range(30) AS r(k)
GROUP BY 1, 2, 3
