SELECT * EXCLUDE (is_current), if(valid_from > valid_to, 'inverted', 'empty') AS problem
FROM {{dimension_versions}}
WHERE valid_from >= valid_to
