SELECT key_id AS customer_id,
       state.email, state.first_name, state.last_name, state.created_at, state.updated_at,
       op, is_deleted,
       source_lsn, source_tx_id, source_ts, kafka_topic, kafka_partition, kafka_offset
FROM {{row_changes}}
WHERE kafka_topic = 'shop.public.customers'
