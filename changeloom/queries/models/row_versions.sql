-- The changes that open a version, with its key and interval.
SELECT *,
       md5(concat_ws('|', key_id, source_lsn)) AS version_sk,
       if(op = 'r', state.created_at, source_ts) AS valid_from,
       lead(valid_from) OVER (PARTITION BY kafka_topic, key_id ORDER BY step) AS valid_to,
       valid_to IS NULL AS is_current
FROM {{committed_changes}}
WHERE opens_version
