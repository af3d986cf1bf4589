-- Commit frequency, repeats and largest gap per group and partition.
WITH o AS (
  SELECT *, (epoch_us(committed_at) - epoch_us(lag(committed_at) OVER (PARTITION BY consumer_group, "partition" ORDER BY committed_at, commit_id))) / 1000000.0 AS gap
  FROM offset_commits
)
SELECT consumer_group, "partition", count(*) AS commits, count(*) - count(DISTINCT committed_offset) AS repeated_offsets,
       min(committed_at) AS first_commit, max(committed_at) AS last_commit, coalesce(max(gap), 0.0) AS max_gap_s
FROM o GROUP BY 1, 2
