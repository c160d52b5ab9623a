SELECT payment_id, p.order_id, o.customer_id, v.customer_sk, payment_method, p.status,
       date_sk AS payment_date_sk, created_at AS payment_created_at, amount,
       if(p.status = 'successful', amount, 0)::DECIMAL(12, 2) AS successful_amount, p.is_deleted
FROM {{current_payments}} AS p
LEFT JOIN {{fct_orders}} AS o USING (order_id)
LEFT JOIN {{calendar_days}} ON day_start <= created_at AND created_at < day_end
LEFT JOIN {{dim_customers}} AS v
  ON v.customer_id = o.customer_id
 AND valid_from <= created_at AND (valid_to <= created_at) IS NOT TRUE
