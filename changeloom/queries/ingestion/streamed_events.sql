-- The rows that the log gains from the stream, without the time at which they are stored.
SELECT kafka_topic, kafka_partition, kafka_offset, key_id, op, is_tombstone, source_table,
       source_lsn, source_tx_id, source_ts, processed_ts
FROM {{keyed_log over drained_log}}
WHERE is_new
