-- Live, complete order items in the shape of the source table.
SELECT * FROM (
    SELECT order_item_id AS id, order_id, product_id, quantity, unit_price
    FROM {{current_order_items}} WHERE NOT is_deleted
)
WHERE COLUMNS(*) IS NOT NULL
