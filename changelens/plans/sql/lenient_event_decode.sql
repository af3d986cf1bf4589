-- Every distinct non-null record with its lenient fields and the damage flag.
WITH {parsed_events},
d AS (SELECT DISTINCT ON ("partition", "offset") * FROM events)
SELECT "partition", "offset", bot, comment, id, length, meta, minor, namespace, parsedcomment, patrolled, revision,
       server_name, server_script_path, server_url, "timestamp", title, type, "user", wiki, corrupt
FROM d
