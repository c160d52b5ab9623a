SELECT key_id AS order_id,
       state.customer_id, state.status, state.total_amount, state.created_at, state.updated_at,
       op, is_deleted,
       source_lsn, source_tx_id, source_ts, kafka_topic, kafka_partition, kafka_offset
FROM {{row_changes}}
WHERE kafka_topic = 'shop.public.orders'
