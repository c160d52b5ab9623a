SELECT * FROM (
    SELECT 'src_customers' AS relation, id, created_at, updated_at FROM src_customers
    UNION ALL SELECT 'src_products', id, created_at, updated_at FROM src_products
    UNION ALL SELECT 'src_orders', id, created_at, updated_at FROM src_orders
    UNION ALL SELECT 'src_payments', id, created_at, updated_at FROM src_payments
)
WHERE created_at > updated_at
