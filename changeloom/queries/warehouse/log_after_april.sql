-- The log after the valid records that the broker took before 2026-05-01.
SELECT * FROM {{complete_log}}
WHERE NOT is_new OR (kafka_topic, kafka_partition, kafka_offset) IN (
    SELECT (kafka_topic, kafka_partition, kafka_offset) FROM wire_records
    WHERE kafka_ts < TIMESTAMPTZ '2026-05-01 00:00:00+00'
)
