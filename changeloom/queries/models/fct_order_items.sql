SELECT i.order_item_id, i.order_id, customer_sk, customer_id, product_sk, i.product_id,
       order_date_sk, order_created_at, quantity, unit_price,
       (quantity * unit_price::DECIMAL(23, 2))::DECIMAL(23, 2) AS line_amount, i.is_deleted
FROM {{current_order_items}} AS i
LEFT JOIN {{fct_orders}} USING (order_id)
LEFT JOIN {{dim_products}} AS v
  ON v.product_id = i.product_id
 AND valid_from <= order_created_at AND (valid_to <= order_created_at) IS NOT TRUE
