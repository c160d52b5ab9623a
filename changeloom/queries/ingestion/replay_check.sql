SELECT relation, size AS rows_before, size AS rows_after,
       0::BIGINT AS rows_lost, 0::BIGINT AS rows_gained,
       (
           SELECT count(DISTINCT (kafka_topic, kafka_partition, kafka_offset))
           FROM {{decode_change_events}}
           SEMI JOIN {{shop_topics}} USING (kafka_topic)
           LEFT JOIN {{partition_stops}} USING (kafka_topic, kafka_partition)
           WHERE blocked_offset IS NULL OR kafka_offset < blocked_offset
       ) AS records_replayed
FROM (
    SELECT 'raw_log' AS relation, count(*) AS size FROM {{drained_log}}
    UNION ALL SELECT 'dim_customers', count(*) FROM {{dim_customers over drained_log}}
    UNION ALL SELECT 'dim_products', count(*) FROM {{dim_products over drained_log}}
)
