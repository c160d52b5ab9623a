SELECT kafka_topic, kafka_partition,
       max(stored) + 1 AS next_offset, min(waiting) AS first_waiting, max(waiting) AS last_waiting,
       coalesce(next_offset > first_waiting, count(waiting) = 0) AS passed_first,
       coalesce(next_offset > last_waiting, count(waiting) = 0) AS passed_last,
       greatest(last_waiting + 1 - coalesce(next_offset, 0), 0) AS offset_lag
FROM (
    SELECT kafka_topic, kafka_partition, kafka_offset AS stored, NULL AS waiting FROM cdc_events
    UNION ALL
    SELECT kafka_topic, kafka_partition, NULL, kafka_offset FROM wire_records
    WHERE kafka_partition IS NOT NULL AND kafka_offset IS NOT NULL
)
SEMI JOIN {{shop_topics}} USING (kafka_topic)
GROUP BY kafka_topic, kafka_partition
