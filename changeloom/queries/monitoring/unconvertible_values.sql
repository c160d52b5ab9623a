SELECT id, image, field_name, kafka_topic, raw_value
FROM {{image_members}}
JOIN cdc_events USING (id)
JOIN {{source_fields}} USING (kafka_topic, field_name)
WHERE field_name != 'id' AND raw_value IS NOT NULL
  AND CASE WHEN column_type = 'BIGINT' THEN as_integer IS NULL
           WHEN column_type = 'INTEGER' THEN try_cast(as_integer AS INTEGER) IS NULL
           WHEN column_type LIKE 'DECIMAL%' THEN as_money IS NULL
           WHEN column_type LIKE 'TIMESTAMP%' THEN as_time IS NULL
      END
