SELECT *, total_amount - calculated_total AS difference
FROM (
    SELECT o.id AS order_id, total_amount,
           sum(quantity * unit_price::DECIMAL(23, 2)) AS calculated_total
    FROM src_orders AS o JOIN src_order_items AS i ON i.order_id = o.id
    GROUP BY ALL
)
WHERE difference != 0
