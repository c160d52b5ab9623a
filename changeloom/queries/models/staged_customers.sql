SELECT key_id AS customer_id,
       old.email AS before_email,
       old.first_name AS before_first_name,
       old.last_name AS before_last_name,
       old.created_at AS before_created_at,
       old.updated_at AS before_updated_at,
       new.email AS after_email,
       new.first_name AS after_first_name,
       new.last_name AS after_last_name,
       new.created_at AS after_created_at,
       new.updated_at AS after_updated_at,
       op, is_tombstone,
       source_lsn, source_tx_id, source_ts, kafka_topic, kafka_partition, kafka_offset
FROM {{typed_log}}
WHERE kafka_topic = 'shop.public.customers'
