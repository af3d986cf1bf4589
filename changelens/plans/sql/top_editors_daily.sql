-- Ten most active human users per wiki and UTC day of event time.
WITH {parsed_events},
counts AS (
  SELECT wiki, DATE '1970-01-01' + CAST("timestamp" // 86400 AS INTEGER) AS day, "user", count(*) AS events
  FROM events
  WHERE bot = false AND type IS NOT NULL AND type <> '142' AND wiki IS NOT NULL AND "user" IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY 1, 2, 3
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY wiki, day ORDER BY events DESC, "user" COLLATE "binary" ASC) AS rank
  FROM counts
)
SELECT wiki, day, CAST(rank AS INTEGER) AS rank, "user", events FROM ranked WHERE rank <= 10
