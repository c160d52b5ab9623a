-- The versions of both type 2 dimensions.
SELECT 'dim_' || entity AS relation, key_id AS entity_id,
       version_sk, valid_from, valid_to, is_current
FROM {{row_versions}}
JOIN {{shop_topics}} USING (kafka_topic)
WHERE entity IN ('customers', 'products')
