SELECT version_sk AS product_sk, key_id AS product_id,
       state.name, state.category, state.price,
       state.created_at AS product_created_at,
       is_deleted, valid_from, valid_to, is_current
FROM {{row_versions}}
WHERE kafka_topic = 'shop.public.products'
