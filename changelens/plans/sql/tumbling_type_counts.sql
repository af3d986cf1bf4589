-- Human events per type in epoch-aligned 5-second batches of record time.
WITH {parsed_events}
SELECT to_timestamp((epoch_us(record_time) // 5000000) * 5) AS window_start,
       to_timestamp((epoch_us(record_time) // 5000000) * 5 + 5) AS window_end,
       type, count(*) AS count
FROM events
WHERE bot = false AND type IS NOT NULL AND type <> '142'
GROUP BY 1, 2, 3
