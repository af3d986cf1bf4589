-- How long records waited for a commit of each consumer group, per hour of arrival.
WITH records AS (
  SELECT DISTINCT "partition", "offset", "timestamp" AS t FROM change_records
),
waits AS (
  SELECT g.consumer_group, r."partition", r."offset", r.t,
    (SELECT min(c.committed_at) FROM offset_commits c
     WHERE c.consumer_group = g.consumer_group AND c."partition" = r."partition" AND c.committed_offset > r."offset") AS done_at
  FROM records r CROSS JOIN (SELECT DISTINCT consumer_group FROM offset_commits) g
)
SELECT consumer_group, date_trunc('hour', t) AS hour_start, count(*) AS records,
  count(*) FILTER (WHERE done_at IS NULL) AS pending,
  avg((epoch_us(done_at) - epoch_us(t)) / 1e6) AS avg_delay_s,
  max((epoch_us(done_at) - epoch_us(t)) / 1e6) AS max_delay_s
FROM waits
GROUP BY 1, 2
