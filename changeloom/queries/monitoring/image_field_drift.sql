WITH images AS (
    SELECT id, kafka_topic, ingested_at, image, count(*) OVER (PARTITION BY kafka_topic) AS total
    FROM (SELECT *, if(op = 'd', 'before', 'after') AS image FROM {{shop_log}})
    WHERE NOT is_tombstone AND json_type(payload -> image) = 'OBJECT'
)
SELECT kafka_topic, field_name, column_type IS NOT NULL AS is_known, count(*) AS present_rows,
       count(*) - count(raw_value) AS null_rows, max(total) - count(*) AS absent_rows,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM images
JOIN {{image_members}} USING (id, image)
LEFT JOIN {{source_fields}} USING (kafka_topic, field_name)
GROUP BY ALL
