SELECT i.id AS order_item_id, i.order_id,
       md5(c.id || '|1000') AS customer_sk, o.customer_id,
       md5(p.id || '|1000') AS product_sk, i.product_id,
       date_sk AS order_date_sk, o.created_at AS order_created_at, quantity, unit_price,
       (quantity * unit_price::DECIMAL(23, 2))::DECIMAL(23, 2) AS line_amount, false AS is_deleted
FROM src_order_items AS i
LEFT JOIN src_orders AS o ON o.id = i.order_id
LEFT JOIN src_customers AS c ON c.id = o.customer_id AND c.created_at <= o.created_at
LEFT JOIN src_products AS p ON p.id = i.product_id AND p.created_at <= o.created_at
LEFT JOIN {{calendar_days}} ON day_start <= o.created_at AND o.created_at < day_end
