-- One row per emission (load_dttm) of the count history.
WITH copies AS (
  SELECT load_dttm, type, count, count(*) AS n FROM type_count_history GROUP BY 1, 2, 3
)
SELECT load_dttm, count(*) AS types, CAST(sum(count) AS BIGINT) AS total_count, CAST(sum(n) AS BIGINT) AS rows,
       max(n) > 1 AS repeated
FROM copies
GROUP BY 1
