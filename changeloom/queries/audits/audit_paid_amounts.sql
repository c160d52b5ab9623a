SELECT *, paid_amount - total_amount AS difference
FROM (
    SELECT o.id AS order_id, total_amount,
           sum(if(p.status = 'successful', amount, 0)) AS paid_amount
    FROM src_orders AS o LEFT JOIN src_payments AS p ON p.order_id = o.id
    GROUP BY ALL
)
WHERE difference != 0
