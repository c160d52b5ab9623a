SELECT * FROM (
    SELECT id AS order_item_id, order_id, product_id,
           (SELECT created_at FROM src_orders AS o WHERE o.id = order_id) AS order_created_at,
           (SELECT created_at FROM src_products AS p WHERE p.id = product_id) AS product_created_at
    FROM src_order_items
)
WHERE order_created_at < product_created_at
