-- Wiki-hours of record time above the wiki's hourly mean plus three population standard deviations.
WITH {parsed_events},
hourly AS (
  SELECT wiki, to_timestamp((epoch_us(record_time) // 3600000000) * 3600) AS hour_start, count(*) AS events
  FROM events
  WHERE bot = false AND type IS NOT NULL AND type <> '142' AND wiki IS NOT NULL
  GROUP BY 1, 2
),
stats AS (
  SELECT wiki, sum(events) / count(*) AS mean,
         sqrt(greatest((sum(events * events) - sum(events) * sum(events) / count(*)) / count(*), 0)) AS sd
  FROM hourly GROUP BY 1
)
SELECT h.wiki, h.hour_start, h.events, s.mean, s.sd
FROM hourly h JOIN stats s USING (wiki)
WHERE h.events > s.mean + 3 * s.sd
