WITH findings(relation, rule, column_name, weight) AS (
    SELECT relation, 'not_null', column_name, null_rows FROM {{check_not_null}}
    UNION ALL SELECT relation, 'unique', column_name, 1 FROM {{check_unique}}
    UNION ALL SELECT relation, 'accepted_values', column_name, 1 FROM {{check_accepted_values}}
    UNION ALL SELECT relation, 'relationship', column_name, 1 FROM {{check_relationships}}
    UNION ALL SELECT relation, 'unique_start', NULL, 1 FROM {{check_unique_version_start}}
    UNION ALL SELECT relation, 'one_current', NULL, 1 FROM {{check_one_current_version}}
    UNION ALL SELECT relation, 'current_flag', NULL, 1 FROM {{dimension_versions}}
              WHERE is_current = (valid_to IS NOT NULL)
    UNION ALL SELECT relation, 'interval_order', NULL, 1 FROM {{check_interval_order}}
    UNION ALL SELECT relation, 'contiguous', NULL, 1 FROM {{check_contiguous_versions}}
    UNION ALL SELECT series, 'no_gaps', NULL, 1 FROM {{check_date_gaps}}
)
SELECT t.relation, t.rule, t.column_name,
       coalesce(sum(weight), 0)::BIGINT AS violations, count(weight) = 0 AS passed
FROM {{declared_tests}} AS t
LEFT JOIN findings AS f
  ON f.relation = t.relation AND f.rule = t.rule AND (f.column_name != t.column_name) IS NOT TRUE
GROUP BY ALL
