SELECT kafka_topic, key_id, source_lsn, op, count(*) AS copies,
       count(DISTINCT kafka_partition) AS partition_count,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM {{shop_log}}
WHERE NOT is_tombstone AND key_id IS NOT NULL AND source_lsn IS NOT NULL AND op IS NOT NULL
GROUP BY ALL
HAVING copies > 1
