-- Per 5-second arrival batch: values and whether any object has 'bot' and 'type' keys.
WITH {parsed_events},
b AS (
  SELECT (epoch_us(record_time) // 5000000) AS batch,
         coalesce(is_obj AND list_contains(json_keys(j), 'bot'), false) AS hb,
         coalesce(is_obj AND list_contains(json_keys(j), 'type'), false) AS ht
  FROM events
)
SELECT to_timestamp(batch * 5) AS window_start, to_timestamp(batch * 5 + 5) AS window_end, count(*) AS rows,
       bool_or(hb) AS has_bot, bool_or(ht) AS has_type, bool_or(hb) AND bool_or(ht) AS usable
FROM b GROUP BY batch
