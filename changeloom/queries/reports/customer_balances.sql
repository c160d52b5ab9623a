WITH live_orders AS (
    SELECT *, (
        SELECT sum(amount) FROM {{current_payments}} AS p
        WHERE p.order_id = o.order_id AND NOT p.is_deleted AND p.status = 'successful'
    ) AS paid
    FROM {{current_orders}} AS o
    WHERE NOT is_deleted AND order_id IS NOT NULL AND customer_id IS NOT NULL
)
SELECT customer_id, email, c.is_deleted AS customer_deleted, count(*) AS order_count,
       coalesce(sum(total_amount), 0) AS ordered_amount, coalesce(sum(paid), 0) AS paid_amount,
       ordered_amount - paid_amount AS balance
FROM live_orders
LEFT JOIN {{current_customers}} AS c USING (customer_id)
GROUP BY customer_id, email, c.is_deleted
