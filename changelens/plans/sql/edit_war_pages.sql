-- Pages on which a user came back within a day after exactly one edit by another user.
WITH {parsed_events},
edits AS (
  SELECT wiki, title, "user" AS editor, "timestamp" AS t, meta.id AS mid
  FROM events
  WHERE bot = false AND type = 'edit' AND wiki IS NOT NULL AND title IS NOT NULL AND "user" IS NOT NULL
    AND "timestamp" IS NOT NULL AND meta.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY meta.id ORDER BY record_time, "partition", "offset") = 1
),
placed AS (
  SELECT *, lag(editor) OVER w AS one, lag(editor, 2) OVER w AS two, lag(t, 2) OVER w AS since
  FROM edits
  WINDOW w AS (PARTITION BY wiki, title ORDER BY t, mid)
)
SELECT wiki, title, count(*) AS returns, count(DISTINCT editor) AS editors,
  to_timestamp(min(t)) AS first_return, to_timestamp(max(t)) AS last_return
FROM placed
WHERE editor = two AND editor <> one AND t - since <= 86400
GROUP BY 1, 2
