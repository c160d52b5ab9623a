SELECT kafka_topic, kafka_partition,
       count(*) AS stored_rows,
       count(*) FILTER (is_new) AS new_rows,
       count(*) FILTER (is_tombstone) AS tombstones,
       max(kafka_offset) + 1 AS next_offset,
       blocked_offset
FROM {{drained_log}}
GROUP BY ALL
