SELECT relation, entity_id, valid_from, count(*) AS versions
FROM {{dimension_versions}}
GROUP BY ALL
HAVING versions > 1
