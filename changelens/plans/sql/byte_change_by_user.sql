-- Bytes added and removed by each human user's edits per wiki.
WITH {parsed_events},
d AS (
  SELECT wiki, "user", length.new - length.old AS delta
  FROM events
  WHERE bot = false AND type = 'edit' AND wiki IS NOT NULL AND "user" IS NOT NULL
    AND length.new IS NOT NULL AND length.old IS NOT NULL
)
SELECT wiki, "user", count(*) AS edits,
       CAST(coalesce(sum(delta) FILTER (WHERE delta > 0), 0) AS BIGINT) AS bytes_added,
       CAST(coalesce(sum(-delta) FILTER (WHERE delta < 0), 0) AS BIGINT) AS bytes_removed,
       CAST(sum(delta) AS BIGINT) AS net
FROM d
GROUP BY 1, 2
