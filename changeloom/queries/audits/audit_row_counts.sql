SELECT *, actual_rows = expected_rows AS passed
FROM (
    SELECT 'src_customers' AS relation, count(*) AS actual_rows, 100::BIGINT AS expected_rows
    FROM src_customers
    UNION ALL SELECT 'src_products', count(*), 50 FROM src_products
    UNION ALL SELECT 'src_orders', count(*), 550 FROM src_orders
)
