-- Bad records, once per (partition, offset), with the first failed check.
WITH {parsed_events},
d AS (SELECT DISTINCT "partition", "offset", value FROM change_records),
e AS (SELECT DISTINCT ON ("partition", "offset") * FROM events)
SELECT d."partition", d."offset",
       CASE WHEN d.value IS NULL THEN 'null_value'
            WHEN NOT e.is_obj THEN 'not_object'
            WHEN e.corrupt THEN 'bad_field'
            WHEN e.bot IS NULL OR e.type IS NULL THEN 'missing_field' END AS reason
FROM d LEFT JOIN e USING ("partition", "offset")
WHERE d.value IS NULL OR NOT e.is_obj OR e.corrupt OR e.bot IS NULL OR e.type IS NULL
