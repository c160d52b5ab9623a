SELECT kafka_topic, kafka_partition, kafka_offset, reason
FROM {{judged_records}}
WHERE reason IS NOT NULL
