-- Payload frames of each distinct chunk: data texts joined by LF, numbered from 1.
WITH c AS (SELECT DISTINCT ON (chunk_id) chunk_id, body FROM sse_chunks),
f AS (
  SELECT chunk_id,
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
)
SELECT chunk_id, CAST(generate_subscripts(payloads, 1) AS INTEGER) AS frame_no, CAST(NULL AS VARCHAR) AS key,
       unnest(payloads) AS value, 'changes' AS topic
FROM f
