-- The columns of each topic's source table, with their types.
SELECT 'shop.public.' || entity AS kafka_topic, column_name AS field_name, column_type
FROM (
    SELECT 'customers' AS entity, * FROM (DESCRIBE src_customers)
    UNION ALL SELECT 'products', * FROM (DESCRIBE src_products)
    UNION ALL SELECT 'orders', * FROM (DESCRIBE src_orders)
    UNION ALL SELECT 'order_items', * FROM (DESCRIBE src_order_items)
    UNION ALL SELECT 'payments', * FROM (DESCRIBE src_payments)
)
