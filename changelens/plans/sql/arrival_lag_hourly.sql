-- Lag of record time behind event time per wiki and hour of arrival.
WITH {parsed_events},
l AS (
  SELECT wiki, to_timestamp((epoch_us(record_time) // 3600000000) * 3600) AS hour_start,
         epoch_us(record_time) - "timestamp" * 1000000 AS lag_us
  FROM events
  WHERE wiki IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT wiki, hour_start, count(*) AS events, sum(lag_us) / count(*) / 1e6 AS avg_lag_s, max(lag_us) / 1e6 AS max_lag_s,
       count(*) FILTER (WHERE lag_us > 600000000) AS late_events, count(*) FILTER (WHERE lag_us < -60000000) AS ahead_events
FROM l
GROUP BY 1, 2
