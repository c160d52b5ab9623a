SELECT key_id AS order_item_id,
       state.order_id, state.product_id, state.quantity, state.unit_price,
       op, is_deleted,
       source_lsn, source_tx_id, source_ts, kafka_topic, kafka_partition, kafka_offset
FROM {{row_changes}}
WHERE kafka_topic = 'shop.public.order_items'
