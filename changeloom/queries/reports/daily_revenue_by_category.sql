SELECT order_date_sk, category, count(*) AS item_rows, count(DISTINCT order_id) AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(line_amount), 0) AS revenue
FROM {{fct_order_items}} AS f
LEFT JOIN {{dim_products}} USING (product_sk)
WHERE NOT f.is_deleted
GROUP BY ALL
