SELECT kafka_topic, kafka_partition, kafka_offset, key_id AS entity_id,
       old.updated_at AS before_updated_at, new.updated_at AS after_updated_at
FROM {{shop_log}}
WHERE op = 'u' AND entity != 'order_items' AND new.updated_at <= old.updated_at
