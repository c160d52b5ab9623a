-- Each log row with the id in its key, and its payload if that is JSON.
SELECT *, try_cast(regexp_extract(key_text, '^-?\d+$') AS BIGINT) AS key_id
FROM (
    SELECT *,
           try_cast(event_key AS JSON) ->> '$.id' AS key_text,
           try_cast(event_payload AS JSON) -> '$.payload' AS payload
    FROM cdc_events
)
