-- The identity of each key's last change.
SELECT kafka_topic,
       arg_max(kafka_partition, step) AS kafka_partition,
       arg_max(kafka_offset, step) AS kafka_offset
FROM {{row_changes}}
GROUP BY kafka_topic, key_id
