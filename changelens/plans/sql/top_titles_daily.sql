-- Ten most edited or created pages per wiki and UTC day of event time.
WITH {parsed_events},
counts AS (
  SELECT wiki, DATE '1970-01-01' + CAST("timestamp" // 86400 AS INTEGER) AS day, title, count(*) AS edits
  FROM events
  WHERE bot = false AND type IN ('edit', 'new') AND wiki IS NOT NULL AND title IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY 1, 2, 3
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY wiki, day ORDER BY edits DESC, title COLLATE "binary" ASC) AS rank
  FROM counts
)
SELECT wiki, day, CAST(rank AS INTEGER) AS rank, title, edits FROM ranked WHERE rank <= 10
