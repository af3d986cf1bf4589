-- The archive holds every record unchanged, repeats included.
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM change_records
