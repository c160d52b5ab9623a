-- Every row of the 21 relations as JSON, with its relation and entity id.
SELECT 'staged_customers' AS relation, customer_id AS entity_id, to_json(r) AS content
FROM {{staged_customers}} AS r
UNION ALL SELECT 'staged_products', product_id, to_json(r) FROM {{staged_products}} AS r
UNION ALL SELECT 'staged_orders', order_id, to_json(r) FROM {{staged_orders}} AS r
UNION ALL SELECT 'staged_order_items', order_item_id, to_json(r) FROM {{staged_order_items}} AS r
UNION ALL SELECT 'staged_payments', payment_id, to_json(r) FROM {{staged_payments}} AS r
UNION ALL SELECT 'customer_events', customer_id, to_json(r) FROM {{customer_events}} AS r
UNION ALL SELECT 'product_events', product_id, to_json(r) FROM {{product_events}} AS r
UNION ALL SELECT 'order_events', order_id, to_json(r) FROM {{order_events}} AS r
UNION ALL SELECT 'order_item_events', order_item_id, to_json(r) FROM {{order_item_events}} AS r
UNION ALL SELECT 'payment_events', payment_id, to_json(r) FROM {{payment_events}} AS r
UNION ALL SELECT 'current_customers', customer_id, to_json(r) FROM {{current_customers}} AS r
UNION ALL SELECT 'current_products', product_id, to_json(r) FROM {{current_products}} AS r
UNION ALL SELECT 'current_orders', order_id, to_json(r) FROM {{current_orders}} AS r
UNION ALL SELECT 'current_order_items', order_item_id, to_json(r) FROM {{current_order_items}} AS r
UNION ALL SELECT 'current_payments', payment_id, to_json(r) FROM {{current_payments}} AS r
UNION ALL SELECT 'dim_customers', customer_id, to_json(r) FROM {{dim_customers}} AS r
UNION ALL SELECT 'dim_products', product_id, to_json(r) FROM {{dim_products}} AS r
UNION ALL SELECT 'dim_date', date_sk, to_json(r) FROM {{calendar_days}} AS r
UNION ALL SELECT 'fct_orders', order_id, to_json(r) FROM {{fct_orders}} AS r
UNION ALL SELECT 'fct_order_items', order_item_id, to_json(r) FROM {{fct_order_items}} AS r
UNION ALL SELECT 'fct_payments', payment_id, to_json(r) FROM {{fct_payments}} AS r
