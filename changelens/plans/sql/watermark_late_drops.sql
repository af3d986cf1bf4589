-- Event-time sliding counts as a stream with 5-second micro-batches of record
-- time and a 10-minute allowed delay keeps them: a batch's watermark is the
-- greatest event time of earlier batches minus 600 s; a row is dropped from
-- each of its windows that ends at or before that watermark.
WITH {parsed_events},
h AS (
  SELECT epoch_us(record_time) // 5000000 AS batch, type, "timestamp" AS et
  FROM events
  WHERE bot = false AND type IS NOT NULL AND type <> '142' AND "timestamp" IS NOT NULL
),
b AS (SELECT batch, max(et) AS max_et FROM h GROUP BY batch),
wm AS (SELECT batch, max(max_et) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600 AS watermark FROM b),
x AS (
  SELECT (h.et // 10 - k) * 10 AS start_s, h.type,
         wm.watermark IS NOT NULL AND (h.et // 10 - k) * 10 + 300 <= wm.watermark AS late
  FROM h JOIN wm USING (batch), range(30) AS r(k)
)
SELECT to_timestamp(start_s) AS window_start, to_timestamp(start_s + 300) AS window_end, type,
       count(*) FILTER (WHERE NOT late) AS count, count(*) FILTER (WHERE late) AS dropped_rows
FROM x GROUP BY start_s, type
