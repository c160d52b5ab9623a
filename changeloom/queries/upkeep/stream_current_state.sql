SELECT entity, key_id AS entity_id,
       if(entity IN ('orders', 'payments'), state.status, NULL) AS status,
       CASE entity WHEN 'products' THEN state.price WHEN 'orders' THEN state.total_amount
                   WHEN 'order_items' THEN state.unit_price WHEN 'payments' THEN state.amount
       END AS amount,
       is_deleted, source_lsn, kafka_partition, kafka_offset
FROM {{row_changes over complete_log}}
SEMI JOIN {{last_changes over complete_log}} USING (kafka_topic, kafka_partition, kafka_offset)
JOIN {{shop_topics}} USING (kafka_topic)
