SELECT relation, entity_id, valid_from, valid_to, lead(valid_from) OVER in_time AS next_valid_from
FROM {{dimension_versions}}
WINDOW in_time AS (
    PARTITION BY relation, entity_id ORDER BY valid_from NULLS LAST, valid_to NULLS LAST
)
QUALIFY valid_to IS DISTINCT FROM next_valid_from
