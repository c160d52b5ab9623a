SELECT DISTINCT id, kafka_topic, kafka_partition, kafka_offset, op, key_text
FROM {{keyed_log}}
JOIN expected_events USING (kafka_topic, op, key_text)
WHERE after_field IS NULL OR ((payload -> 'after') ->> after_field) = after_value
