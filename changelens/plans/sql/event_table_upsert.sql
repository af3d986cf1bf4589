-- One row per meta.id: the earliest distinct record carrying it and the number of such records.
WITH {parsed_events},
d AS (
  SELECT DISTINCT ON ("partition", "offset") meta.id AS meta_id, "partition", "offset", record_time, wiki, type, "user", title,
         to_timestamp("timestamp") AS event_time
  FROM events WHERE meta.id IS NOT NULL
),
r AS (SELECT *, row_number() OVER (PARTITION BY meta_id ORDER BY record_time, "partition", "offset") AS rn,
             count(*) OVER (PARTITION BY meta_id) AS copies FROM d)
SELECT meta_id, "partition", "offset", record_time, wiki, type, "user", title, event_time, copies FROM r WHERE rn = 1
