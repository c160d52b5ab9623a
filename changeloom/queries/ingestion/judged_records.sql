-- Each wire record with its parsed key and value, and the first reason to reject it.
SELECT *,
       CASE WHEN kafka_topic IS NULL THEN 'no_topic'
            WHEN kafka_partition IS NULL THEN 'no_partition'
            WHEN kafka_offset IS NULL THEN 'no_offset'
            WHEN record_key IS NOT NULL AND k IS NULL THEN 'key_not_json'
            WHEN json_type(k) != 'OBJECT' THEN 'key_not_object'
            WHEN NOT json_exists(k, '$.payload') THEN 'key_no_payload'
            WHEN json_type(k, '$.payload') != 'OBJECT' THEN 'key_payload_not_object'
            WHEN record_value IS NULL THEN NULL
            WHEN v IS NULL THEN 'value_not_json'
            WHEN json_type(v) != 'OBJECT' THEN 'value_not_object'
            WHEN NOT json_exists(v, '$.payload') THEN 'value_no_payload'
            WHEN json_type(v, '$.payload') != 'OBJECT' THEN 'value_payload_not_object'
            WHEN coalesce(v ->> '$.payload.op', '') NOT IN ('r', 'c', 'u', 'd')
                THEN 'unsupported_op'
            WHEN json_type(v, '$.payload.source') IS DISTINCT FROM 'OBJECT' THEN 'bad_source'
            WHEN NOT regexp_full_match((v -> '$.payload.source.ts_us')::TEXT, 'null|-?\d+')
                THEN 'bad_source_ts'
            WHEN NOT regexp_full_match((v -> '$.payload.ts_us')::TEXT, 'null|-?\d+')
                THEN 'bad_processed_ts'
       END AS reason
FROM (
    SELECT *,
           try_cast(try(decode(record_key)) AS JSON) AS k,
           try_cast(try(decode(record_value)) AS JSON) AS v
    FROM wire_records
)
