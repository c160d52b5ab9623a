SELECT * EXCLUDE (op)
FROM {{order_events}}
SEMI JOIN {{last_changes}} USING (kafka_topic, kafka_partition, kafka_offset)
