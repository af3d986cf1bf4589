-- Minutes of arrival with more than five times the median records per minute.
WITH m AS (
  SELECT to_timestamp((epoch_us("timestamp") // 60000000) * 60) AS minute_start, count(*) AS records
  FROM change_records GROUP BY 1
),
md AS (SELECT CAST(median(records) AS DOUBLE) AS median_records FROM m)
SELECT minute_start, records, median_records FROM m, md WHERE records > 5 * median_records
