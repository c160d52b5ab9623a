-- The five captured tables and their topics.
SELECT entity, 'shop.public.' || entity AS kafka_topic
FROM unnest(['customers', 'products', 'orders', 'order_items', 'payments']) AS tables(entity)
