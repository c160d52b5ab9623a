SELECT 'src_products' AS relation, 'price' AS column_name, id, price AS bad_value
FROM src_products WHERE price < 0
UNION ALL
SELECT 'src_orders', 'total_amount', id, total_amount FROM src_orders WHERE total_amount < 0
UNION ALL
SELECT 'src_order_items', 'quantity', id, quantity FROM src_order_items WHERE quantity < 1
UNION ALL
SELECT 'src_order_items', 'unit_price', id, unit_price FROM src_order_items WHERE unit_price < 0
UNION ALL
SELECT 'src_payments', 'amount', id, amount FROM src_payments WHERE amount < 0
