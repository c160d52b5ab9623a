-- The 118 declared tests as (relation, rule, column_name).
WITH entities AS (
    SELECT entity, rtrim(entity, 's') AS singular, rtrim(entity, 's') || '_id' AS id
    FROM {{shop_topics}}
),
dimensions AS (
    SELECT 'dim_' || entity AS name, id, singular || '_sk' AS sk
    FROM entities WHERE entity IN ('customers', 'products')
),
tests(relation, rule, columns) AS (
    SELECT 'staged_' || entity, 'not_null',
           [id, 'is_tombstone', 'kafka_topic', 'kafka_partition', 'kafka_offset'] FROM entities
    UNION ALL SELECT singular || '_events', 'not_null',
           [id, 'op', 'source_lsn', 'source_tx_id', 'source_ts'] FROM entities
    UNION ALL SELECT unnest(['staged_' || entity, singular || '_events']), 'accepted_values',
           ['op'] FROM entities
    UNION ALL SELECT 'current_' || entity, unnest(['not_null', 'unique']), [id] FROM entities
    UNION ALL SELECT name, 'not_null', [sk, id, 'valid_from', 'is_current'] FROM dimensions
    UNION ALL SELECT name, 'unique', [sk] FROM dimensions
    UNION ALL SELECT name,
           unnest(['unique_start', 'one_current', 'current_flag', 'interval_order', 'contiguous']),
           [id] FROM dimensions
    UNION ALL VALUES
        ('dim_date', 'not_null', ['date_sk', 'date', 'year', 'month', 'day_of_week', 'is_weekend']),
        ('dim_date', 'unique', ['date_sk', 'date']),
        ('dim_date', 'accepted_values', ['month', 'day_of_week']),
        ('dim_date', 'no_gaps', ['date']),
        ('fct_orders', 'not_null', ['order_id', 'customer_id', 'customer_sk', 'order_date_sk']),
        ('fct_orders', 'unique', ['order_id']),
        ('fct_orders', 'relationship', ['customer_sk', 'order_date_sk']),
        ('fct_order_items', 'not_null',
            ['order_item_id', 'customer_sk', 'product_sk', 'order_date_sk']),
        ('fct_order_items', 'unique', ['order_item_id']),
        ('fct_payments', 'not_null',
            ['payment_id', 'customer_id', 'customer_sk', 'payment_date_sk']),
        ('fct_payments', 'unique', ['payment_id'])
)
SELECT relation, rule, unnest(columns) AS column_name FROM tests
