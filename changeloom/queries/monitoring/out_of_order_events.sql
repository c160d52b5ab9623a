SELECT kafka_topic, kafka_partition, kafka_offset, key_id, op, source_lsn,
       max(source_lsn) OVER (
           PARTITION BY kafka_topic, kafka_partition, key_id ORDER BY kafka_offset
       ) AS newest_earlier_lsn
FROM {{shop_log}}
WHERE NOT is_tombstone AND key_id IS NOT NULL
QUALIFY source_lsn < newest_earlier_lsn
