-- Human events per wiki and day on the topic, and those that only the captured text has.
WITH {parsed_events},
{captured_payloads},
copies AS (
  SELECT meta.id AS id, 0 AS source, record_time AS moment, "partition" AS a, "offset" AS b, bot, type, wiki, "timestamp" AS t FROM events
  UNION ALL
  SELECT meta_id, 1, received_at, chunk_id, frame_no,
    CASE WHEN json_type(vp, '$.bot') = 'BOOLEAN' THEN json_extract_string(vp, '$.bot')::BOOLEAN END,
    json_extract_string(vp, '$.type'), json_extract_string(vp, '$.wiki'),
    CASE WHEN json_type(vp, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(vp, '$.timestamp')::BIGINT END
  FROM captured
),
united AS (
  SELECT * FROM copies WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY source, moment, a, b) = 1
)
SELECT wiki, to_timestamp(t)::DATE AS day, count(*) FILTER (source = 0) AS in_topic, count(*) FILTER (source = 1) AS recovered,
  count(*) FILTER (source = 1) / count(*) AS missed_share
FROM united WHERE NOT bot AND type <> '142' AND wiki IS NOT NULL AND t IS NOT NULL GROUP BY ALL
