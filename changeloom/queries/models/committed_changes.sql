-- The last change of each key in each transaction, and whether it alters anything tracked.
SELECT *,
       tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY kafka_topic, key_id ORDER BY step)
           AS opens_version
FROM (
    SELECT *,
           CASE kafka_topic
               WHEN 'shop.public.customers'
                   THEN json_array(is_deleted, state.email, state.first_name, state.last_name)
               WHEN 'shop.public.products'
                   THEN json_array(is_deleted, state.name, state.category, state.price::TEXT)
               ELSE json_array(is_deleted, state.status)
           END::TEXT AS tracked
    FROM {{row_changes}}
    QUALIFY step = max(step) OVER (PARTITION BY kafka_topic, key_id, source_tx_id)
)
