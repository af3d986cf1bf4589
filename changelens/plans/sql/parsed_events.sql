-- Topic records with their payloads parsed under the 18-field event schema.
-- texts: each non-null value decoded as UTF-8; is_obj: the value is one JSON
-- object, whose text is then j (null otherwise). events: lenient fields (a field whose JSON type does not fit is
-- null) plus corrupt, true when the value is not one JSON object or some
-- present field does not fit. Booleans need true/false, bigints JSON integers
-- within 64-bit range, structs objects; strings take any value's text.
texts AS (
  SELECT "partition", "offset", "timestamp" AS record_time, try(decode(value)) AS j
  FROM change_records
  WHERE value IS NOT NULL
),
valid AS (
  SELECT "partition", "offset", record_time, j AS text, CASE WHEN json_valid(j) THEN j END AS vj
  FROM texts
),
objs AS (
  SELECT "partition", "offset", record_time, text,
         coalesce(json_type(vj) = 'OBJECT', false) AS is_obj,
         CASE WHEN json_type(vj) = 'OBJECT' THEN vj END AS j
  FROM valid
),
events AS (
  SELECT "partition", "offset", record_time, text, j, is_obj,
    CASE WHEN NOT is_obj THEN true ELSE NOT (
      (json_type(j, '$.bot') IS NULL OR json_type(j, '$.bot') = 'NULL' OR (CASE WHEN json_type(j, '$.bot') = 'BOOLEAN' THEN json_extract_string(j, '$.bot')::BOOLEAN END) IS NOT NULL)
      AND (json_type(j, '$.id') IS NULL OR json_type(j, '$.id') = 'NULL' OR (CASE WHEN json_type(j, '$.id') = 'BIGINT' OR (json_type(j, '$.id') = 'UBIGINT' AND json_extract_string(j, '$.id')::UBIGINT <= 9223372036854775807) THEN json_extract_string(j, '$.id')::BIGINT END) IS NOT NULL)
      AND coalesce(json_type(j, '$.length'), 'NULL') IN ('NULL', 'OBJECT')
      AND (json_type(j, '$.length') IS DISTINCT FROM 'OBJECT' OR (json_type(j, '$.length.new') IS NULL OR json_type(j, '$.length.new') = 'NULL' OR (CASE WHEN json_type(j, '$.length.new') = 'BIGINT' OR (json_type(j, '$.length.new') = 'UBIGINT' AND json_extract_string(j, '$.length.new')::UBIGINT <= 9223372036854775807) THEN json_extract_string(j, '$.length.new')::BIGINT END) IS NOT NULL))
      AND (json_type(j, '$.length') IS DISTINCT FROM 'OBJECT' OR (json_type(j, '$.length.old') IS NULL OR json_type(j, '$.length.old') = 'NULL' OR (CASE WHEN json_type(j, '$.length.old') = 'BIGINT' OR (json_type(j, '$.length.old') = 'UBIGINT' AND json_extract_string(j, '$.length.old')::UBIGINT <= 9223372036854775807) THEN json_extract_string(j, '$.length.old')::BIGINT END) IS NOT NULL))
      AND coalesce(json_type(j, '$.meta'), 'NULL') IN ('NULL', 'OBJECT')
      AND (json_type(j, '$.meta') IS DISTINCT FROM 'OBJECT' OR (json_type(j, '$.meta.offset') IS NULL OR json_type(j, '$.meta.offset') = 'NULL' OR (CASE WHEN json_type(j, '$.meta.offset') = 'BIGINT' OR (json_type(j, '$.meta.offset') = 'UBIGINT' AND json_extract_string(j, '$.meta.offset')::UBIGINT <= 9223372036854775807) THEN json_extract_string(j, '$.meta.offset')::BIGINT END) IS NOT NULL))
      AND (json_type(j, '$.meta') IS DISTINCT FROM 'OBJECT' OR (json_type(j, '$.meta.partition') IS NULL OR json_type(j, '$.meta.partition') = 'NULL' OR (CASE WHEN json_type(j, '$.meta.partition') = 'BIGINT' OR (json_type(j, '$.meta.partition') = 'UBIGINT' AND json_extract_string(j, '$.meta.partition')::UBIGINT <= 9223372036854775807) THEN json_extract_string(j, '$.meta.partition')::BIGINT END) IS NOT NULL))
      AND (json_type(j, '$.minor') IS NULL OR json_type(j, '$.minor') = 'NULL' OR (CASE WHEN json_type(j, '$.minor') = 'BOOLEAN' THEN json_extract_string(j, '$.minor')::BOOLEAN END) IS NOT NULL)
      AND (json_type(j, '$.namespace') IS NULL OR json_type(j, '$.namespace') = 'NULL' OR (CASE WHEN json_type(j, '$.namespace') = 'BIGINT' OR (json_type(j, '$.namespace') = 'UBIGINT' AND json_extract_string(j, '$.namespace')::UBIGINT <= 9223372036854775807) THEN json_extract_string(j, '$.namespace')::BIGINT END) IS NOT NULL)
      AND (json_type(j, '$.patrolled') IS NULL OR json_type(j, '$.patrolled') = 'NULL' OR (CASE WHEN json_type(j, '$.patrolled') = 'BOOLEAN' THEN json_extract_string(j, '$.patrolled')::BOOLEAN END) IS NOT NULL)
      AND coalesce(json_type(j, '$.revision'), 'NULL') IN ('NULL', 'OBJECT')
      AND (json_type(j, '$.revision') IS DISTINCT FROM 'OBJECT' OR (json_type(j, '$.revision.new') IS NULL OR json_type(j, '$.revision.new') = 'NULL' OR (CASE WHEN json_type(j, '$.revision.new') = 'BIGINT' OR (json_type(j, '$.revision.new') = 'UBIGINT' AND json_extract_string(j, '$.revision.new')::UBIGINT <= 9223372036854775807) THEN json_extract_string(j, '$.revision.new')::BIGINT END) IS NOT NULL))
      AND (json_type(j, '$.revision') IS DISTINCT FROM 'OBJECT' OR (json_type(j, '$.revision.old') IS NULL OR json_type(j, '$.revision.old') = 'NULL' OR (CASE WHEN json_type(j, '$.revision.old') = 'BIGINT' OR (json_type(j, '$.revision.old') = 'UBIGINT' AND json_extract_string(j, '$.revision.old')::UBIGINT <= 9223372036854775807) THEN json_extract_string(j, '$.revision.old')::BIGINT END) IS NOT NULL))
      AND (json_type(j, '$.timestamp') IS NULL OR json_type(j, '$.timestamp') = 'NULL' OR (CASE WHEN json_type(j, '$.timestamp') = 'BIGINT' OR (json_type(j, '$.timestamp') = 'UBIGINT' AND json_extract_string(j, '$.timestamp')::UBIGINT <= 9223372036854775807) THEN json_extract_string(j, '$.timestamp')::BIGINT END) IS NOT NULL)
    ) END AS corrupt,
    CASE WHEN is_obj THEN CASE WHEN json_type(j, '$.bot') = 'BOOLEAN' THEN json_extract_string(j, '$.bot')::BOOLEAN END END AS "bot",
    CASE WHEN is_obj THEN json_extract_string(j, '$.comment') END AS "comment",
    CASE WHEN is_obj THEN CASE WHEN json_type(j, '$.id') = 'BIGINT' OR (json_type(j, '$.id') = 'UBIGINT' AND json_extract_string(j, '$.id')::UBIGINT <= 9223372036854775807) THEN json_extract_string(j, '$.id')::BIGINT END END AS "id",
    CASE WHEN is_obj AND json_type(j, '$.length') = 'OBJECT' THEN struct_pack("new" := CASE WHEN json_type(j, '$.length.new') = 'BIGINT' OR (json_type(j, '$.length.new') = 'UBIGINT' AND json_extract_string(j, '$.length.new')::UBIGINT <= 9223372036854775807) THEN json_extract_string(j, '$.length.new')::BIGINT END, "old" := CASE WHEN json_type(j, '$.length.old') = 'BIGINT' OR (json_type(j, '$.length.old') = 'UBIGINT' AND json_extract_string(j, '$.length.old')::UBIGINT <= 9223372036854775807) THEN json_extract_string(j, '$.length.old')::BIGINT END) END AS "length",
    CASE WHEN is_obj AND json_type(j, '$.meta') = 'OBJECT' THEN struct_pack("domain" := json_extract_string(j, '$.meta.domain'), "dt" := json_extract_string(j, '$.meta.dt'), "id" := json_extract_string(j, '$.meta.id'), "offset" := CASE WHEN json_type(j, '$.meta.offset') = 'BIGINT' OR (json_type(j, '$.meta.offset') = 'UBIGINT' AND json_extract_string(j, '$.meta.offset')::UBIGINT <= 9223372036854775807) THEN json_extract_string(j, '$.meta.offset')::BIGINT END, "partition" := CASE WHEN json_type(j, '$.meta.partition') = 'BIGINT' OR (json_type(j, '$.meta.partition') = 'UBIGINT' AND json_extract_string(j, '$.meta.partition')::UBIGINT <= 9223372036854775807) THEN json_extract_string(j, '$.meta.partition')::BIGINT END, "request_id" := json_extract_string(j, '$.meta.request_id'), "stream" := json_extract_string(j, '$.meta.stream'), "topic" := json_extract_string(j, '$.meta.topic'), "uri" := json_extract_string(j, '$.meta.uri')) END AS "meta",
    CASE WHEN is_obj THEN CASE WHEN json_type(j, '$.minor') = 'BOOLEAN' THEN json_extract_string(j, '$.minor')::BOOLEAN END END AS "minor",
    CASE WHEN is_obj THEN CASE WHEN json_type(j, '$.namespace') = 'BIGINT' OR (json_type(j, '$.namespace') = 'UBIGINT' AND json_extract_string(j, '$.namespace')::UBIGINT <= 9223372036854775807) THEN json_extract_string(j, '$.namespace')::BIGINT END END AS "namespace",
    CASE WHEN is_obj THEN json_extract_string(j, '$.parsedcomment') END AS "parsedcomment",
    CASE WHEN is_obj THEN CASE WHEN json_type(j, '$.patrolled') = 'BOOLEAN' THEN json_extract_string(j, '$.patrolled')::BOOLEAN END END AS "patrolled",
    CASE WHEN is_obj AND json_type(j, '$.revision') = 'OBJECT' THEN struct_pack("new" := CASE WHEN json_type(j, '$.revision.new') = 'BIGINT' OR (json_type(j, '$.revision.new') = 'UBIGINT' AND json_extract_string(j, '$.revision.new')::UBIGINT <= 9223372036854775807) THEN json_extract_string(j, '$.revision.new')::BIGINT END, "old" := CASE WHEN json_type(j, '$.revision.old') = 'BIGINT' OR (json_type(j, '$.revision.old') = 'UBIGINT' AND json_extract_string(j, '$.revision.old')::UBIGINT <= 9223372036854775807) THEN json_extract_string(j, '$.revision.old')::BIGINT END) END AS "revision",
    CASE WHEN is_obj THEN json_extract_string(j, '$.server_name') END AS "server_name",
    CASE WHEN is_obj THEN json_extract_string(j, '$.server_script_path') END AS "server_script_path",
    CASE WHEN is_obj THEN json_extract_string(j, '$.server_url') END AS "server_url",
    CASE WHEN is_obj THEN CASE WHEN json_type(j, '$.timestamp') = 'BIGINT' OR (json_type(j, '$.timestamp') = 'UBIGINT' AND json_extract_string(j, '$.timestamp')::UBIGINT <= 9223372036854775807) THEN json_extract_string(j, '$.timestamp')::BIGINT END END AS "timestamp",
    CASE WHEN is_obj THEN json_extract_string(j, '$.title') END AS "title",
    CASE WHEN is_obj THEN json_extract_string(j, '$.type') END AS "type",
    CASE WHEN is_obj THEN json_extract_string(j, '$.user') END AS "user",
    CASE WHEN is_obj THEN json_extract_string(j, '$.wiki') END AS "wiki"
  FROM objs
)
