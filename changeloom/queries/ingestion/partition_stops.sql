-- The lowest rejected offset of each partition of the five topics.
SELECT kafka_topic, kafka_partition, min(kafka_offset) AS blocked_offset
FROM {{rejected_records}}
SEMI JOIN {{shop_topics}} USING (kafka_topic)
GROUP BY ALL
