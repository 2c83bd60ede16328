SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" AS ts, timestamp_type
FROM topic_records
