SELECT kafka_topic, kafka_partition, kafka_offset,
       CASE WHEN reason IS NOT NULL THEN 'quarantined'
            WHEN is_tombstone IS NULL THEN 'already_stored'
            ELSE 'stored'
       END AS outcome,
       reason, key_id, op, is_tombstone
FROM (
    SELECT DISTINCT * FROM {{judged_records}}
    WHERE kafka_topic IS NULL OR kafka_topic IN (SELECT kafka_topic FROM {{shop_topics}})
)
LEFT JOIN {{new_events}} USING (kafka_topic, kafka_partition, kafka_offset)
