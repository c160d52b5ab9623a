SELECT kafka_topic, kafka_partition, kafka_offset,
       k ->> '$.payload' AS event_key,
       try_cast(regexp_extract(k ->> '$.payload.id', '^-?\d+$') AS BIGINT) AS key_id,
       try(decode(record_value)) AS event_payload,
       v ->> '$.payload.op' AS op,
       record_value IS NULL AS is_tombstone,
       v ->> '$.payload.source.db' AS source_db,
       v ->> '$.payload.source.schema' AS source_schema,
       v ->> '$.payload.source.table' AS source_table,
       try_cast(regexp_extract(v ->> '$.payload.source.lsn', '^-?\d+$') AS BIGINT) AS source_lsn,
       try_cast(regexp_extract(v ->> '$.payload.source.txId', '^-?\d+$') AS BIGINT) AS source_tx_id,
       make_timestamptz(try_cast(v ->> '$.payload.source.ts_us' AS BIGINT)) AS source_ts,
       make_timestamptz(try_cast(v ->> '$.payload.ts_us' AS BIGINT)) AS processed_ts
FROM {{judged_records}}
WHERE reason IS NULL
