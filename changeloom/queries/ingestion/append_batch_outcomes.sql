SELECT kafka_topic, kafka_partition,
       count(*) AS delivered,
       count(reason) AS rejected,
       count(DISTINCT added.kafka_offset) AS inserted,
       delivered - rejected - inserted AS duplicates
FROM {{judged_records}}
SEMI JOIN {{shop_topics}} USING (kafka_topic)
LEFT JOIN {{new_events}} AS added USING (kafka_topic, kafka_partition, kafka_offset)
GROUP BY kafka_topic, kafka_partition
