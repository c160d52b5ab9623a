-- The log after each partition has been stored up to its first rejected record.
SELECT *
FROM {{complete_log}}
LEFT JOIN {{partition_stops}} USING (kafka_topic, kafka_partition)
WHERE NOT is_new OR blocked_offset IS NULL OR kafka_offset < blocked_offset
