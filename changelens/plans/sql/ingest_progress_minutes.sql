-- Records per minute of arrival, running total and every-100th reports.
WITH m AS (
  SELECT to_timestamp((epoch_us("timestamp") // 60000000) * 60) AS minute_start, count(*) AS records
  FROM change_records GROUP BY 1
),
r AS (SELECT *, sum(records) OVER (ORDER BY minute_start) AS running_total FROM m)
SELECT minute_start, records, CAST(running_total AS BIGINT) AS running_total,
       CAST(running_total // 100 - (running_total - records) // 100 AS BIGINT) AS reports
FROM r
