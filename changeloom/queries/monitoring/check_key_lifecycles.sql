WITH steps AS (
    SELECT *, if(is_tombstone, 'tombstone', coalesce(op, '?')) AS label,
           lag(label) OVER (PARTITION BY kafka_topic, key_id ORDER BY kafka_offset, kafka_partition)
               AS previous
    FROM {{shop_log}}
    WHERE key_id IS NOT NULL
)
SELECT kafka_topic, key_id, count(*) AS records,
       string_agg(label, ',' ORDER BY kafka_offset, kafka_partition)
           FILTER (label != 'u' OR previous IS DISTINCT FROM 'u') AS operations,
       CASE WHEN operations = 'c,u,d,tombstone' THEN 'complete'
            WHEN operations IN ('c', 'c,u', 'c,u,d') THEN 'open'
            ELSE 'other'
       END AS verdict,
       bool_and(is_tombstone OR (payload ->> '$.source.snapshot') IS NOT DISTINCT FROM 'false')
           AS all_streamed
FROM steps
GROUP BY kafka_topic, key_id
