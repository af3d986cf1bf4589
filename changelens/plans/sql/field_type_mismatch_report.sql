-- Per schema field (struct leaves as 'meta.offset'), JSON-object payloads whose
-- present non-null value does not fit the declared type.
WITH {parsed_events},
objects AS (SELECT * FROM events WHERE is_obj),
counts AS (
  SELECT 'bot' AS field, count(*) FILTER (WHERE json_type(j, '$.bot') IS NOT NULL AND json_type(j, '$.bot') <> 'NULL' AND "bot" IS NULL) AS mismatches FROM objects
  UNION ALL
  SELECT 'id' AS field, count(*) FILTER (WHERE json_type(j, '$.id') IS NOT NULL AND json_type(j, '$.id') <> 'NULL' AND "id" IS NULL) AS mismatches FROM objects
  UNION ALL
  SELECT 'length' AS field, count(*) FILTER (WHERE json_type(j, '$.length') IS NOT NULL AND json_type(j, '$.length') <> 'NULL' AND "length" IS NULL) AS mismatches FROM objects
  UNION ALL
  SELECT 'length.new' AS field, count(*) FILTER (WHERE json_type(j, '$.length') = 'OBJECT' AND json_type(j, '$.length.new') IS NOT NULL AND json_type(j, '$.length.new') <> 'NULL' AND "length"."new" IS NULL) AS mismatches FROM objects
  UNION ALL
  SELECT 'length.old' AS field, count(*) FILTER (WHERE json_type(j, '$.length') = 'OBJECT' AND json_type(j, '$.length.old') IS NOT NULL AND json_type(j, '$.length.old') <> 'NULL' AND "length"."old" IS NULL) AS mismatches FROM objects
  UNION ALL
  SELECT 'meta' AS field, count(*) FILTER (WHERE json_type(j, '$.meta') IS NOT NULL AND json_type(j, '$.meta') <> 'NULL' AND "meta" IS NULL) AS mismatches FROM objects
  UNION ALL
  SELECT 'meta.offset' AS field, count(*) FILTER (WHERE json_type(j, '$.meta') = 'OBJECT' AND json_type(j, '$.meta.offset') IS NOT NULL AND json_type(j, '$.meta.offset') <> 'NULL' AND "meta"."offset" IS NULL) AS mismatches FROM objects
  UNION ALL
  SELECT 'meta.partition' AS field, count(*) FILTER (WHERE json_type(j, '$.meta') = 'OBJECT' AND json_type(j, '$.meta.partition') IS NOT NULL AND json_type(j, '$.meta.partition') <> 'NULL' AND "meta"."partition" IS NULL) AS mismatches FROM objects
  UNION ALL
  SELECT 'minor' AS field, count(*) FILTER (WHERE json_type(j, '$.minor') IS NOT NULL AND json_type(j, '$.minor') <> 'NULL' AND "minor" IS NULL) AS mismatches FROM objects
  UNION ALL
  SELECT 'namespace' AS field, count(*) FILTER (WHERE json_type(j, '$.namespace') IS NOT NULL AND json_type(j, '$.namespace') <> 'NULL' AND "namespace" IS NULL) AS mismatches FROM objects
  UNION ALL
  SELECT 'patrolled' AS field, count(*) FILTER (WHERE json_type(j, '$.patrolled') IS NOT NULL AND json_type(j, '$.patrolled') <> 'NULL' AND "patrolled" IS NULL) AS mismatches FROM objects
  UNION ALL
  SELECT 'revision' AS field, count(*) FILTER (WHERE json_type(j, '$.revision') IS NOT NULL AND json_type(j, '$.revision') <> 'NULL' AND "revision" IS NULL) AS mismatches FROM objects
  UNION ALL
  SELECT 'revision.new' AS field, count(*) FILTER (WHERE json_type(j, '$.revision') = 'OBJECT' AND json_type(j, '$.revision.new') IS NOT NULL AND json_type(j, '$.revision.new') <> 'NULL' AND "revision"."new" IS NULL) AS mismatches FROM objects
  UNION ALL
  SELECT 'revision.old' AS field, count(*) FILTER (WHERE json_type(j, '$.revision') = 'OBJECT' AND json_type(j, '$.revision.old') IS NOT NULL AND json_type(j, '$.revision.old') <> 'NULL' AND "revision"."old" IS NULL) AS mismatches FROM objects
  UNION ALL
  SELECT 'timestamp' AS field, count(*) FILTER (WHERE json_type(j, '$.timestamp') IS NOT NULL AND json_type(j, '$.timestamp') <> 'NULL' AND "timestamp" IS NULL) AS mismatches FROM objects
)
SELECT field, mismatches FROM counts WHERE mismatches > 0
