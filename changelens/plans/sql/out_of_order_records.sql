-- Records more than 60 s behind the latest earlier record of their partition.
WITH d AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM change_records),
p AS (
  SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM d
)
SELECT "partition", "offset", "timestamp", prior_max, (epoch_us(prior_max) - epoch_us("timestamp")) / 1000000.0 AS behind_s
FROM p
WHERE (epoch_us(prior_max) - epoch_us("timestamp")) / 1000000.0 > 60
