-- Captured events without a topic record within an hour of their first capture.
WITH {parsed_events},
{captured_payloads},
first AS (
  SELECT meta_id, received_at, capture, chunk_id FROM captured WHERE meta_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY meta_id ORDER BY received_at, chunk_id, frame_no) = 1
)
SELECT meta_id, received_at AS captured_at, capture, chunk_id FROM first f
WHERE NOT EXISTS (SELECT 1 FROM events e WHERE e.meta.id = f.meta_id
  AND e.record_time BETWEEN f.received_at - INTERVAL 3600 SECOND AND f.received_at + INTERVAL 3600 SECOND)
