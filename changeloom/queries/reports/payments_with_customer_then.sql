SELECT payment_id, order_id, f.customer_id, customer_sk, payment_created_at, payment_method, status,
       amount, successful_amount, f.is_deleted, email, first_name, last_name
FROM {{fct_payments}} AS f
JOIN {{dim_customers}} USING (customer_sk)
