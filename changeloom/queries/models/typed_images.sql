-- One row per log row and image, with every column that any entity has.
SELECT id, image,
       max(raw_value) FILTER (field_name = 'email') AS email,
       max(raw_value) FILTER (field_name = 'first_name') AS first_name,
       max(raw_value) FILTER (field_name = 'last_name') AS last_name,
       max(as_time) FILTER (field_name = 'created_at') AS created_at,
       max(as_time) FILTER (field_name = 'updated_at') AS updated_at,
       max(raw_value) FILTER (field_name = 'name') AS name,
       max(raw_value) FILTER (field_name = 'category') AS category,
       max(as_money) FILTER (field_name = 'price') AS price,
       max(as_integer) FILTER (field_name = 'customer_id') AS customer_id,
       max(raw_value) FILTER (field_name = 'status') AS status,
       max(as_money) FILTER (field_name = 'total_amount') AS total_amount,
       max(as_integer) FILTER (field_name = 'order_id') AS order_id,
       max(as_integer) FILTER (field_name = 'product_id') AS product_id,
       max(try_cast(as_integer AS INTEGER)) FILTER (field_name = 'quantity') AS quantity,
       max(as_money) FILTER (field_name = 'unit_price') AS unit_price,
       max(raw_value) FILTER (field_name = 'payment_method') AS payment_method,
       max(as_money) FILTER (field_name = 'amount') AS amount
FROM {{image_members}}
GROUP BY id, image
