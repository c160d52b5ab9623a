SELECT relation, entity_id, count(*) - count(valid_to) AS current_versions, count(*) AS versions
FROM {{dimension_versions}}
GROUP BY ALL
HAVING current_versions != 1
