-- Each revision's place in the chain of revisions it continues.
WITH RECURSIVE {parsed_events},
revisions AS (
  SELECT wiki, revision."new" AS rev, revision."old" AS parent FROM events
  WHERE type IN ('edit', 'new') AND wiki IS NOT NULL AND revision."new" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY wiki, revision."new" ORDER BY record_time, "partition", "offset") = 1
),
links AS (
  SELECT r.*, p.rev IS NOT NULL AS follows FROM revisions r LEFT JOIN revisions p ON p.wiki = r.wiki AND p.rev = r.parent AND r.parent < r.rev
),
chains AS (
  SELECT wiki, rev, rev AS chain, 1 AS place FROM links WHERE NOT follows
  UNION ALL
  SELECT l.wiki, l.rev, c.chain, c.place + 1 FROM chains c JOIN links l ON l.wiki = c.wiki AND l.parent = c.rev AND l.follows
)
SELECT l.wiki, l.rev AS revision, l.parent, c.chain, c.place, NOT l.follows AND l.parent IS NOT NULL AS gap,
  (SELECT count(*) FROM links n WHERE n.wiki = l.wiki AND n.parent = l.rev AND n.follows) AS followers
FROM links l JOIN chains c ON c.wiki = l.wiki AND c.rev = l.rev
