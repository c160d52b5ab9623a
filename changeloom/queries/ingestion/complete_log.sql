-- The log after every valid record has been stored.
SELECT *, false AS is_new FROM cdc_events
UNION ALL BY NAME
SELECT * EXCLUDE (key_id),
       (SELECT max(id) FROM cdc_events)
           + row_number() OVER (ORDER BY kafka_topic, kafka_partition, kafka_offset) AS id,
       true AS is_new
FROM {{new_events}}
