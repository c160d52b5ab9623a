SELECT product_id,
       past.product_sk AS old_product_sk,
       past.name AS old_name,
       past.category AS old_category,
       past.price AS old_price,
       past.valid_to AS old_valid_to,
       live.product_sk AS new_product_sk,
       live.name AS new_name,
       live.category AS new_category,
       live.price AS new_price,
       live.valid_from AS new_valid_from
FROM {{dim_products}} AS past
JOIN {{dim_products}} AS live USING (product_id)
WHERE NOT past.is_current AND NOT past.is_deleted AND live.is_current AND NOT live.is_deleted
