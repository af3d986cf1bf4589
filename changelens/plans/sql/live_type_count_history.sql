-- Snapshots per 10 s of a count that starts with the first records of 2024-03-07 06:00 UTC.
WITH {parsed_events},
starts AS (
  SELECT "partition", min("offset") AS first FROM change_records
  WHERE epoch_us("timestamp") >= 1709791200000000 GROUP BY 1
),
human AS (
  SELECT epoch_us(record_time) // 10000000 AS pane, type
  FROM events JOIN starts USING ("partition")
  WHERE "offset" >= first AND bot = false AND type IS NOT NULL AND type <> '142'
)
SELECT type, count(*) AS count, to_timestamp((pane + k) * 10) AS load_dttm
FROM human, range(1, 31) AS r(k)
WHERE (pane + k) * 10 > 1709791200
GROUP BY type, pane + k
