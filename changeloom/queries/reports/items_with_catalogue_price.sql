SELECT order_item_id, order_id, f.product_id, product_sk, order_created_at, quantity, unit_price,
       f.is_deleted, category, price AS catalogue_price,
       (unit_price - price)::DECIMAL(23, 2) AS price_difference
FROM {{fct_order_items}} AS f
JOIN {{dim_products}} USING (product_sk)
