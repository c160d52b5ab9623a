SELECT relation, fact_id, old.keys AS old_keys, new.keys AS new_keys
FROM {{fact_keys}} AS old
JOIN {{fact_keys over complete_log}} AS new USING (relation, fact_id)
WHERE old.keys != new.keys
