SELECT key_id AS product_id,
       old.name AS before_name,
       old.category AS before_category,
       old.price AS before_price,
       old.created_at AS before_created_at,
       old.updated_at AS before_updated_at,
       new.name AS after_name,
       new.category AS after_category,
       new.price AS after_price,
       new.created_at AS after_created_at,
       new.updated_at AS after_updated_at,
       op, is_tombstone,
       source_lsn, source_tx_id, source_ts, kafka_topic, kafka_partition, kafka_offset
FROM {{typed_log}}
WHERE kafka_topic = 'shop.public.products'
