-- Activity of human users on the days after they first appear on a wiki.
WITH {parsed_events},
active AS (
  SELECT DISTINCT wiki, "user", DATE '1970-01-01' + CAST("timestamp" // 86400 AS INTEGER) AS day
  FROM events
  WHERE bot = false AND type IS NOT NULL AND type <> '142' AND wiki IS NOT NULL AND "user" IS NOT NULL AND "timestamp" IS NOT NULL
),
cohorts AS (SELECT wiki, "user", min(day) AS cohort_day FROM active GROUP BY 1, 2),
sizes AS (SELECT wiki, cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY 1, 2)
SELECT wiki, cohort_day, day, cohort_size, count(*) AS active_editors, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (wiki, "user") JOIN sizes USING (wiki, cohort_day)
GROUP BY wiki, cohort_day, day, cohort_size
