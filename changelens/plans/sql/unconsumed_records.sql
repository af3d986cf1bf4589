-- Records at or after the 'type-counts' group's latest committed offset, once each.
WITH l AS (
  SELECT "partition", committed_offset,
         row_number() OVER (PARTITION BY "partition" ORDER BY committed_at DESC, commit_id DESC) AS rn
  FROM offset_commits WHERE consumer_group = 'type-counts'
),
d AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM change_records)
SELECT d."partition", d."offset", d."timestamp", d.value
FROM d LEFT JOIN (SELECT * FROM l WHERE rn = 1) p USING ("partition")
WHERE p.committed_offset IS NULL OR d."offset" >= p.committed_offset
