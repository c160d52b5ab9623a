SELECT key_id AS order_id,
       old.customer_id AS before_customer_id,
       old.status AS before_status,
       old.total_amount AS before_total_amount,
       old.created_at AS before_created_at,
       old.updated_at AS before_updated_at,
       new.customer_id AS after_customer_id,
       new.status AS after_status,
       new.total_amount AS after_total_amount,
       new.created_at AS after_created_at,
       new.updated_at AS after_updated_at,
       op, is_tombstone,
       source_lsn, source_tx_id, source_ts, kafka_topic, kafka_partition, kafka_offset
FROM {{typed_log}}
WHERE kafka_topic = 'shop.public.orders'
