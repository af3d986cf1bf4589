-- Frames by kind, CRLF use and length of each distinct chunk.
WITH c AS (SELECT DISTINCT ON (chunk_id) chunk_id, capture, body FROM sse_chunks),
f AS (
  SELECT chunk_id, capture, body,
         list_filter(list_transform(regexp_split_to_array(replace(body, chr(13) || chr(10), chr(10)), '\n\n+'),
                                    lambda b: list_filter(string_split(b, chr(10)), lambda l: l <> '')),
                     lambda fr: len(fr) > 0) AS frames
  FROM c
)
SELECT chunk_id, capture, CAST(len(frames) AS BIGINT) AS frames,
       CAST(len(list_filter(frames, lambda fr: len(list_filter(fr, lambda l: NOT starts_with(l, ':'))) = 0)) AS BIGINT) AS comment_frames,
       CAST(len(list_filter(frames, lambda fr:
         len(list_filter(fr, lambda l: starts_with(l, 'data:'))) > 0 AND
         array_to_string(list_transform(list_filter(fr, lambda l: starts_with(l, 'data:')),
                                        lambda l: regexp_replace(l, '^data: ?', '')), chr(10)) <> '')) AS BIGINT) AS payload_frames,
       contains(body, chr(13) || chr(10)) AS crlf,
       CAST(length(body) AS BIGINT) AS body_chars
FROM f
