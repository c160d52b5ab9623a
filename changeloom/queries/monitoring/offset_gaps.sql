SELECT kafka_topic, kafka_partition, kafka_offset + 1 AS first_missing,
       lead(kafka_offset) OVER (PARTITION BY kafka_topic, kafka_partition ORDER BY kafka_offset) - 1
           AS last_missing,
       last_missing - first_missing + 1 AS missing_count
FROM cdc_events
QUALIFY missing_count > 0
