-- Each member of each row image, as text and as every type that the text fits.
SELECT *,
       try_cast(regexp_extract(raw_value, '^-?\d+$') AS BIGINT) AS as_integer,
       try_cast(regexp_extract(raw_value, '^-?\d+(\.\d+)?([eE][-+]?\d+)?$') AS DECIMAL(12, 2))
           AS as_money,
       try_cast(regexp_extract(raw_value, '^\d{4}-\d\d-\d\dT[\d:.]+(Z|[-+][\d:]+)$') AS TIMESTAMPTZ)
           AS as_time
FROM (
    SELECT id, image, field_name, document ->> field_name AS raw_value
    FROM (
        SELECT id, image, payload -> image AS document,
               unnest(json_keys(payload -> image)) AS field_name
        FROM (SELECT id, payload, unnest(['before', 'after']) AS image FROM {{keyed_log}})
    )
)
