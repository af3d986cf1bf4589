-- Every non-null record parsed strictly: damaged payloads give all-null fields.
WITH {parsed_events}
SELECT
  CASE WHEN NOT corrupt THEN bot END AS bot, CASE WHEN NOT corrupt THEN comment END AS comment,
  CASE WHEN NOT corrupt THEN id END AS id, CASE WHEN NOT corrupt THEN length END AS length,
  CASE WHEN NOT corrupt THEN meta END AS meta, CASE WHEN NOT corrupt THEN minor END AS minor,
  CASE WHEN NOT corrupt THEN namespace END AS namespace, CASE WHEN NOT corrupt THEN parsedcomment END AS parsedcomment,
  CASE WHEN NOT corrupt THEN patrolled END AS patrolled, CASE WHEN NOT corrupt THEN revision END AS revision,
  CASE WHEN NOT corrupt THEN server_name END AS server_name, CASE WHEN NOT corrupt THEN server_script_path END AS server_script_path,
  CASE WHEN NOT corrupt THEN server_url END AS server_url, CASE WHEN NOT corrupt THEN "timestamp" END AS "timestamp",
  CASE WHEN NOT corrupt THEN title END AS title, CASE WHEN NOT corrupt THEN type END AS type,
  CASE WHEN NOT corrupt THEN "user" END AS "user", CASE WHEN NOT corrupt THEN wiki END AS wiki
FROM events
