-- Commits that moved a group's position backwards on a partition.
WITH o AS (
  SELECT *, lag(committed_offset) OVER (PARTITION BY consumer_group, "partition" ORDER BY committed_at, commit_id) AS previous_offset
  FROM offset_commits
)
SELECT commit_id, consumer_group, "partition", committed_offset, previous_offset, previous_offset - committed_offset AS rewound_by
FROM o WHERE committed_offset < previous_offset
