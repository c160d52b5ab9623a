SELECT key_id AS order_id, state.status, is_deleted, source_lsn, valid_from, valid_to, is_current,
       epoch_us(valid_to) - epoch_us(valid_from) AS duration_us
FROM {{row_versions}}
WHERE kafka_topic = 'shop.public.orders'
