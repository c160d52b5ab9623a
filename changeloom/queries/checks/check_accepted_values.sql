SELECT relation, column_name, value AS bad_value, count(*) AS occurrences
FROM (
    SELECT relation, column_name, value FROM {{tested_values}}
    WHERE rule = 'accepted_values'
      AND NOT regexp_full_match(value, CASE column_name
          WHEN 'op' THEN '[rcud]' WHEN 'month' THEN '[1-9]|1[0-2]' ELSE '[1-7]'
      END)
    UNION ALL
    SELECT 'src_orders', 'status', status FROM src_orders
    WHERE status NOT IN ('new', 'paid', 'processing', 'shipped', 'delivered', 'cancelled')
    UNION ALL
    SELECT 'src_payments', 'status', status FROM src_payments
    WHERE status NOT IN ('pending', 'failed', 'successful')
    UNION ALL
    SELECT 'src_payments', 'payment_method', payment_method FROM src_payments
    WHERE payment_method NOT IN ('card', 'cash', 'bank_transfer')
)
GROUP BY ALL
