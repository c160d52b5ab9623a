SELECT customer_id,
       past.customer_sk AS old_customer_sk,
       past.email AS old_email,
       past.first_name AS old_first_name,
       past.last_name AS old_last_name,
       past.valid_to AS old_valid_to,
       live.customer_sk AS new_customer_sk,
       live.email AS new_email,
       live.first_name AS new_first_name,
       live.last_name AS new_last_name,
       live.valid_from AS new_valid_from
FROM {{dim_customers}} AS past
JOIN {{dim_customers}} AS live USING (customer_id)
WHERE NOT past.is_current AND NOT past.is_deleted AND live.is_current AND NOT live.is_deleted
