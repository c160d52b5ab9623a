SELECT kafka_topic, to_timestamp(floor(epoch(source_ts) / 3600) * 3600) AS hour_start,
       count(*) FILTER (op = 'r') AS snapshots, count(*) FILTER (op = 'c') AS creates,
       count(*) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes
FROM (SELECT DISTINCT * FROM {{decode_change_events}} WHERE NOT is_tombstone)
SEMI JOIN {{shop_topics}} USING (kafka_topic)
GROUP BY ALL
