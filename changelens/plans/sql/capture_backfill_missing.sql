-- Captured events whose meta.id is not on the topic: the first captured copy of each.
WITH {parsed_events},
c AS (SELECT DISTINCT ON (chunk_id) chunk_id, received_at, body FROM sse_chunks),
f AS (
  SELECT chunk_id, received_at,
         list_filter(
           list_transform(
             list_filter(
               list_transform(regexp_split_to_array(replace(body, chr(13) || chr(10), chr(10)), '\n\n+'),
                              lambda b: list_filter(string_split(b, chr(10)), lambda l: l <> '')),
               lambda fr: len(fr) > 0),
             lambda fr: CASE WHEN len(list_filter(fr, lambda l: starts_with(l, 'data:'))) > 0 THEN
               array_to_string(list_transform(list_filter(fr, lambda l: starts_with(l, 'data:')),
                                              lambda l: regexp_replace(l, '^data: ?', '')), chr(10)) END),
           lambda p: p IS NOT NULL AND p <> '') AS payloads
  FROM c
),
p AS (SELECT chunk_id, received_at, CAST(generate_subscripts(payloads, 1) AS INTEGER) AS frame_no, unnest(payloads) AS value FROM f),
v AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS vp FROM p),
ids AS (
  SELECT *, CASE WHEN json_type(vp) = 'OBJECT' AND json_type(vp, '$.meta') = 'OBJECT' THEN json_extract_string(vp, '$.meta.id') END AS meta_id
  FROM v
),
missing AS (
  SELECT * FROM ids
  WHERE meta_id IS NOT NULL AND meta_id NOT IN (SELECT meta.id FROM events WHERE meta.id IS NOT NULL)
),
r AS (SELECT *, row_number() OVER (PARTITION BY meta_id ORDER BY received_at, chunk_id, frame_no) AS rn,
             count(*) OVER (PARTITION BY meta_id) AS occurrences FROM missing)
SELECT meta_id, chunk_id, frame_no, value, occurrences FROM r WHERE rn = 1
