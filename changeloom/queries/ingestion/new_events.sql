-- The valid records of the five topics that the log lacks, each once.
SELECT DISTINCT *
FROM {{decode_change_events}}
SEMI JOIN {{shop_topics}} USING (kafka_topic)
ANTI JOIN cdc_events USING (kafka_topic, kafka_partition, kafka_offset)
