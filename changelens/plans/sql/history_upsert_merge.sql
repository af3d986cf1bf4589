-- The count history with new sliding counts merged by (type, load_dttm = window_end).
WITH {parsed_events},
human AS (
  SELECT (epoch_us(record_time) // 10000000) AS pane, type
  FROM events
  WHERE bot = false AND type IS NOT NULL AND type <> '142'
),
new_rows AS (
  SELECT type, count(*) AS count, to_timestamp((pane - k) * 10 + 300) AS load_dttm
  FROM human, range(30) AS r(k)
  GROUP BY (pane - k), type
),
old_rows AS (SELECT DISTINCT type, count, load_dttm FROM type_count_history)
SELECT type, count, load_dttm FROM old_rows
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.type = old_rows.type AND n.load_dttm = old_rows.load_dttm)
UNION ALL
SELECT type, count, load_dttm FROM new_rows
