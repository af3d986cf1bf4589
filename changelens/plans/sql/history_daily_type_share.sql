-- Each type's share of the day's counted window events, over distinct history rows.
WITH d AS (SELECT DISTINCT type, count, load_dttm FROM type_count_history),
t AS (
  SELECT DATE '1970-01-01' + CAST(epoch_us(load_dttm) // 86400000000 AS INTEGER) AS day, type, CAST(sum(count) AS BIGINT) AS total
  FROM d GROUP BY 1, 2
)
SELECT day, type, total, total / sum(total) OVER (PARTITION BY day) AS share FROM t
