SELECT order_id, f.customer_id, customer_sk, order_created_at, status, total_amount, f.is_deleted,
       email, first_name, last_name
FROM {{fct_orders}} AS f
JOIN {{dim_customers}} USING (customer_sk)
