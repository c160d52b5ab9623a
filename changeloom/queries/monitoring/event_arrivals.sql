SELECT check_id, kafka_topic, op, key_text, count(id) > 0 AS arrived,
       min(ingested_at) AS first_ingested_at,
       bool_or((((payload -> 'after') ->> after_field) = after_value) IS TRUE)
           FILTER (after_field IS NOT NULL) AS content_matches
FROM expected_events
LEFT JOIN {{keyed_log}} USING (kafka_topic, op, key_text)
GROUP BY ALL
