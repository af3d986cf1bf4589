-- Payloads of the captured text, each chunk once, with the text if it is JSON (vp) and the event id.
captured_chunks AS (SELECT DISTINCT ON (chunk_id) chunk_id, capture, received_at, body FROM sse_chunks),
captured_frames AS (
  SELECT chunk_id, capture, received_at,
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
  FROM captured_chunks
),
payloads AS (SELECT chunk_id, capture, received_at, CAST(generate_subscripts(payloads, 1) AS INTEGER) AS frame_no, unnest(payloads) AS value FROM captured_frames),
valid_payloads AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS vp FROM payloads),
captured AS (
  SELECT *, CASE WHEN json_type(vp) = 'OBJECT' AND json_type(vp, '$.meta') = 'OBJECT' THEN json_extract_string(vp, '$.meta.id') END AS meta_id
  FROM valid_payloads
)
