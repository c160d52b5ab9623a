WITH compared AS (
    SELECT kafka_topic, list(field_name) AS names FROM {{source_fields}}
    WHERE field_name NOT IN ('id', 'created_at', 'updated_at')
    GROUP BY kafka_topic
),
changes AS (
    SELECT *,
           list_transform(names, lambda name: to_json(old) ->> name) AS old_values,
           list_transform(names, lambda name: to_json(new) ->> name) AS new_values
    FROM {{shop_log}} JOIN compared USING (kafka_topic)
    WHERE NOT is_tombstone AND key_id IS NOT NULL AND source_lsn IS NOT NULL
    QUALIFY lead(id) OVER (
        PARTITION BY kafka_topic, key_id, source_lsn ORDER BY kafka_offset, kafka_partition
    ) IS NULL
)
SELECT kafka_topic, kafka_partition, kafka_offset, key_id AS entity_id, op, source_lsn,
       lag(source_lsn) OVER life AS previous_lsn,
       CASE WHEN previous_lsn IS NULL THEN 'no_predecessor'
            WHEN list_count(old_values) = 0 THEN 'no_before_image'
            WHEN old_values IS DISTINCT FROM lag(new_values) OVER life THEN 'image_differs'
       END AS problem
FROM changes
WINDOW life AS (PARTITION BY kafka_topic, key_id ORDER BY source_lsn)
QUALIFY op IN ('u', 'd') AND problem IS NOT NULL
