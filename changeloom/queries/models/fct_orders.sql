SELECT o.order_id, v.customer_sk, o.customer_id, o.status, o.total_amount,
       date_sk AS order_date_sk, o.created_at AS order_created_at, o.updated_at AS order_updated_at,
       o.is_deleted
FROM {{current_orders}} AS o
LEFT JOIN {{calendar_days}} ON day_start <= o.created_at AND o.created_at < day_end
LEFT JOIN {{dim_customers}} AS v
  ON v.customer_id = o.customer_id
 AND valid_from <= o.created_at AND (valid_to <= o.created_at) IS NOT TRUE
