-- Hourly roll-up of distinct history rows per type.
WITH d AS (SELECT DISTINCT type, count, load_dttm FROM type_count_history)
SELECT to_timestamp((epoch_us(load_dttm) // 3600000000) * 3600) AS hour_start, type,
       count(DISTINCT load_dttm) AS emissions, avg(count) AS avg_count, max(count) AS max_count
FROM d
GROUP BY 1, 2
