-- Latest committed position per group and partition against the end of the partition.
WITH l AS (
  SELECT consumer_group, "partition", committed_offset, committed_at,
         row_number() OVER (PARTITION BY consumer_group, "partition" ORDER BY committed_at DESC, commit_id DESC) AS rn
  FROM offset_commits
),
e AS (SELECT "partition", max("offset") + 1 AS end_offset FROM change_records GROUP BY 1)
SELECT l.consumer_group, l."partition", l.committed_offset, l.committed_at, coalesce(e.end_offset, 0) AS end_offset,
       coalesce(e.end_offset, 0) - l.committed_offset AS lag
FROM l LEFT JOIN e USING ("partition") WHERE rn = 1
