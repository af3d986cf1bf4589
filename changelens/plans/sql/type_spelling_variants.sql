-- Type spellings that differ from their trimmed lower-case form.
WITH {parsed_events}
SELECT type AS raw_type, lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS normalized_type, count(*) AS events
FROM events
WHERE type IS NOT NULL AND type <> lower(regexp_replace(type, '^\s+|\s+$', '', 'g'))
GROUP BY 1, 2
