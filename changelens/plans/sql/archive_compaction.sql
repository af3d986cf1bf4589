-- One row per (partition, offset) with the UTC date of its record time.
SELECT DISTINCT ON ("partition", "offset") key, value, topic, "partition", "offset", "timestamp", timestampType,
       DATE '1970-01-01' + CAST(epoch_us("timestamp") // 86400000000 AS INTEGER) AS record_date
FROM change_records
