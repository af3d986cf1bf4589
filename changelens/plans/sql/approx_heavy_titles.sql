-- Pages with at least 1% of their wiki's human edits, with exact counts.
WITH {parsed_events},
t AS (
  SELECT wiki, title, count(*) AS est_edits FROM events
  WHERE bot = false AND type = 'edit' AND wiki IS NOT NULL AND title IS NOT NULL
  GROUP BY 1, 2
),
w AS (SELECT wiki, CAST(sum(est_edits) AS BIGINT) AS total_edits FROM t GROUP BY 1)
SELECT wiki, title, est_edits, total_edits FROM t JOIN w USING (wiki) WHERE est_edits >= 0.01 * total_edits
