-- Runs of the counting job: a new run starts after a pause of more than 30 s.
WITH t AS (SELECT DISTINCT load_dttm FROM type_count_history),
g AS (
  SELECT load_dttm,
         CASE WHEN lag(load_dttm) OVER (ORDER BY load_dttm) IS NULL
                OR epoch_us(load_dttm) - epoch_us(lag(load_dttm) OVER (ORDER BY load_dttm)) > 30000000
              THEN 1 ELSE 0 END AS starts
  FROM t
),
r AS (SELECT load_dttm, sum(starts) OVER (ORDER BY load_dttm) AS run FROM g),
s AS (SELECT run, min(load_dttm) AS run_start, max(load_dttm) AS run_end, count(*) AS emissions FROM r GROUP BY run)
SELECT s.run_start, s.run_end, s.emissions,
       (SELECT count(*) FROM r WHERE r.run = s.run AND epoch_us(r.load_dttm) < epoch_us(s.run_start) + 300000000) AS warmup_emissions
FROM s
