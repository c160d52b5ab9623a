SELECT 'broker' AS origin, product_id, op, is_tombstone, before_price, after_name, after_price,
       source_lsn, source_tx_id, source_ts
FROM {{staged_products over complete_log}}
SEMI JOIN {{new_events}} USING (kafka_topic, kafka_partition, kafka_offset)
UNION ALL
SELECT 'edit', product_id, op, false, before_row.price, after_row.name, after_row.price,
       source_lsn, source_tx_id, source_ts
FROM product_edits
WHERE op IN ('r', 'c', 'u', 'd')
UNION ALL
SELECT 'edit', product_id, NULL, true, NULL, NULL, NULL, NULL, NULL, NULL
FROM product_edits
WHERE op = 'd'
