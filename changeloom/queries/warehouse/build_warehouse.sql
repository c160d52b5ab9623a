SELECT relation,
       CASE split_part(relation, '_', 1)
           WHEN 'staged' THEN 'stg' WHEN 'dim' THEN 'marts' WHEN 'fct' THEN 'marts' ELSE 'int'
       END AS layer,
       if(regexp_full_match(relation, 'staged_.*|.*_events'), 'view', 'table') AS kind,
       coalesce(size, 0) AS row_count,
       if(layer = 'stg' OR relation = 'dim_date', NULL, coalesce(deleted, 0)) AS deleted_rows,
       tests, failed_tests
FROM (
    SELECT relation, count(*) AS tests, count(*) FILTER (NOT passed) AS failed_tests
    FROM {{warehouse_quality_report}} GROUP BY relation
)
LEFT JOIN (
    SELECT relation, count(*) AS size,
           count(*) FILTER ((content ->> 'is_deleted') = 'true') AS deleted
    FROM {{warehouse_rows}} GROUP BY relation
) USING (relation)
