-- The value, as text, that each declared test looks at in each row.
SELECT relation, rule, column_name, entity_id, content ->> column_name AS value
FROM {{warehouse_rows}}
JOIN {{declared_tests}} USING (relation)
