SELECT key_id AS order_item_id,
       old.order_id AS before_order_id,
       old.product_id AS before_product_id,
       old.quantity AS before_quantity,
       old.unit_price AS before_unit_price,
       new.order_id AS after_order_id,
       new.product_id AS after_product_id,
       new.quantity AS after_quantity,
       new.unit_price AS after_unit_price,
       op, is_tombstone,
       source_lsn, source_tx_id, source_ts, kafka_topic, kafka_partition, kafka_offset
FROM {{typed_log}}
WHERE kafka_topic = 'shop.public.order_items'
