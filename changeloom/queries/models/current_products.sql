SELECT * EXCLUDE (op)
FROM {{product_events}}
SEMI JOIN {{last_changes}} USING (kafka_topic, kafka_partition, kafka_offset)
