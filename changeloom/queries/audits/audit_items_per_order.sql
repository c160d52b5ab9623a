SELECT order_id, count(*) AS item_count FROM src_order_items GROUP BY ALL HAVING item_count > 10
