-- Captured payloads per capture process and hour of receipt, with and without an id, and those found on the topic.
WITH {parsed_events},
c AS (SELECT DISTINCT ON (chunk_id) chunk_id, capture, received_at, body FROM sse_chunks),
f AS (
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
  FROM c
),
p AS (SELECT capture, received_at, unnest(payloads) AS payload FROM f),
v AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS vp FROM p),
ids AS (
  SELECT capture, to_timestamp((epoch_us(received_at) // 3600000000) * 3600) AS hour_start,
         CASE WHEN json_type(vp) = 'OBJECT' AND json_type(vp, '$.meta') = 'OBJECT' THEN json_extract_string(vp, '$.meta.id') END AS meta_id
  FROM v
),
topic AS (SELECT DISTINCT meta.id AS meta_id FROM events WHERE meta.id IS NOT NULL)
SELECT capture, hour_start, count(*) AS payloads, count(ids.meta_id) AS with_id,
       count(*) FILTER (WHERE topic.meta_id IS NOT NULL) AS in_topic,
       count(ids.meta_id) - count(*) FILTER (WHERE topic.meta_id IS NOT NULL) AS missing
FROM ids LEFT JOIN topic USING (meta_id)
GROUP BY 1, 2
