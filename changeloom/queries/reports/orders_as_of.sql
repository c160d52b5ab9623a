WITH committed AS (
    SELECT *,
           max(step) OVER (PARTITION BY key_id) AS last_step,
           max(step) FILTER (ingested_at < TIMESTAMPTZ '2026-01-01 00:00:00+00')
               OVER (PARTITION BY key_id) AS last_known_step
    FROM {{row_changes}}
    WHERE kafka_topic = 'shop.public.orders' AND key_id IS NOT NULL
      AND source_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
)
SELECT a.key_id AS order_id, a.state.customer_id, a.state.status, a.state.total_amount,
       a.is_deleted, a.source_lsn, k.state.status AS known_status, k.source_lsn AS known_lsn,
       a.step IS NOT DISTINCT FROM k.step AS was_up_to_date
FROM committed AS a
LEFT JOIN committed AS k ON k.key_id = a.key_id AND k.step = a.last_known_step
WHERE a.step = a.last_step
