SELECT 'fct_orders' AS relation, 'customer_sk' AS column_name, order_id AS child_id,
       customer_sk AS missing_value
FROM {{fct_orders}} ANTI JOIN {{dim_customers}} USING (customer_sk) WHERE customer_sk IS NOT NULL
UNION ALL
SELECT 'fct_orders', 'order_date_sk', order_id, order_date_sk::TEXT
FROM {{fct_orders}} WHERE order_date_sk NOT IN (SELECT date_sk FROM {{calendar_days}})
UNION ALL
SELECT 'src_orders', 'customer_id', id, customer_id::TEXT
FROM src_orders WHERE customer_id NOT IN (SELECT id FROM src_customers)
UNION ALL
SELECT 'src_order_items', 'order_id', id, order_id::TEXT
FROM src_order_items WHERE order_id NOT IN (SELECT id FROM src_orders)
UNION ALL
SELECT 'src_order_items', 'product_id', id, product_id::TEXT
FROM src_order_items WHERE product_id NOT IN (SELECT id FROM src_products)
UNION ALL
SELECT 'src_payments', 'order_id', id, order_id::TEXT
FROM src_payments WHERE order_id NOT IN (SELECT id FROM src_orders)
