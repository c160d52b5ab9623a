SELECT relation, column_name, entity_id, count(*) AS null_rows
FROM {{tested_values}}
WHERE rule = 'not_null' AND value IS NULL
GROUP BY ALL
