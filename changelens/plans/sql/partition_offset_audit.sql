-- Per partition: offset completeness and repeats.
SELECT "partition", count(*) AS rows, count(DISTINCT "offset") AS distinct_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(*) - count(DISTINCT "offset") AS repeated_rows,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM change_records
GROUP BY 1
