SELECT key_id AS payment_id,
       old.order_id AS before_order_id,
       old.payment_method AS before_payment_method,
       old.status AS before_status,
       old.amount AS before_amount,
       old.created_at AS before_created_at,
       old.updated_at AS before_updated_at,
       new.order_id AS after_order_id,
       new.payment_method AS after_payment_method,
       new.status AS after_status,
       new.amount AS after_amount,
       new.created_at AS after_created_at,
       new.updated_at AS after_updated_at,
       op, is_tombstone,
       source_lsn, source_tx_id, source_ts, kafka_topic, kafka_partition, kafka_offset
FROM {{typed_log}}
WHERE kafka_topic = 'shop.public.payments'
