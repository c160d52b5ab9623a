SELECT version_sk AS customer_sk, key_id AS customer_id,
       state.email, state.first_name, state.last_name,
       state.created_at AS customer_created_at,
       is_deleted, valid_from, valid_to, is_current
FROM {{row_versions}}
WHERE kafka_topic = 'shop.public.customers'
