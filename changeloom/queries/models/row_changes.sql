-- Each change with the one image that it leaves, and its `step` in its key's log order.
SELECT *,
       if(op = 'd', old, new) AS state,
       op = 'd' AS is_deleted,
       row_number() OVER (
           PARTITION BY kafka_topic, key_id
           ORDER BY source_lsn NULLS LAST, kafka_offset, kafka_partition
       ) AS step
FROM {{typed_log}}
WHERE NOT is_tombstone
