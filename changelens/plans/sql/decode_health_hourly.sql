-- Per hour of arrival, records by decode outcome and the share that is not good.
-- Copies share (partition, offset) and value, so each record row takes the
-- outcome of its (partition, offset).
WITH {parsed_events},
e AS (SELECT DISTINCT ON ("partition", "offset") * FROM events),
r AS (
  SELECT c."timestamp",
         CASE WHEN c.value IS NULL THEN 'null_value'
              WHEN NOT e.is_obj THEN 'not_object'
              WHEN e.corrupt THEN 'bad_field'
              WHEN e.bot IS NULL OR e.type IS NULL THEN 'missing_field' END AS reason
  FROM change_records c LEFT JOIN e USING ("partition", "offset")
)
SELECT to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) AS hour_start, count(*) AS records,
       count(*) FILTER (WHERE reason IS NULL) AS good,
       count(*) FILTER (WHERE reason = 'null_value') AS null_values,
       count(*) FILTER (WHERE reason = 'not_object') AS not_objects,
       count(*) FILTER (WHERE reason = 'bad_field') AS bad_fields,
       count(*) FILTER (WHERE reason = 'missing_field') AS missing_fields,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS DOUBLE) / count(*) AS bad_share
FROM r GROUP BY 1
