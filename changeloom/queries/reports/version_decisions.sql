SELECT kafka_topic, kafka_partition, kafka_offset, key_id AS entity_id, source_lsn, source_tx_id,
       CASE opens_version WHEN true THEN 'version' WHEN false THEN 'unchanged' ELSE 'superseded' END
           AS decision
FROM {{row_changes}}
LEFT JOIN (SELECT id, opens_version FROM {{committed_changes}}) USING (id)
WHERE kafka_topic IN ('shop.public.customers', 'shop.public.products')
