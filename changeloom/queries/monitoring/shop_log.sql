-- The rows of the five topics, with their typed images.
SELECT * FROM {{typed_log}} JOIN {{shop_topics}} USING (kafka_topic)
