SELECT *,
       CASE WHEN to_json(merged) IN (SELECT to_json(started) FROM {{dim_products}} AS started)
                THEN 'unchanged'
            WHEN product_sk IN (SELECT product_sk FROM {{dim_products}}) THEN 'updated'
            ELSE 'inserted'
       END AS merge_action
FROM {{dim_products over complete_log}} AS merged
