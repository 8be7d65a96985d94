WITH earlier AS (
    SELECT 'schemas' AS relation_name, * FROM src_schemas
    UNION ALL BY NAME SELECT 'tables' AS relation_name, * FROM src_tables
    UNION ALL BY NAME SELECT 'columns' AS relation_name, * FROM src_columns
    UNION ALL BY NAME SELECT 'constraints' AS relation_name, * FROM src_constraints
    UNION ALL BY NAME SELECT 'statistics' AS relation_name, * FROM src_statistics
    UNION ALL BY NAME SELECT 'partitions' AS relation_name, * FROM src_partitions
    UNION ALL BY NAME SELECT 'code' AS relation_name, * FROM src_code
    UNION ALL BY NAME SELECT 'grants' AS relation_name, * FROM src_grants
), later AS (
    FROM {{later_rows}}
    UNION ALL BY NAME SELECT 'columns' AS relation_name, * FROM later_columns
    UNION ALL BY NAME SELECT 'code' AS relation_name, * FROM later_code
), definitions AS (
    SELECT * EXCLUDE (table_rows, data_length, index_length, auto_increment_value, create_time, index_stats)
             REPLACE (list_sort(key_columns) AS key_columns, list_sort(params) AS params),
           CASE relation_name
               WHEN 'schemas' THEN ['']
               WHEN 'tables' THEN [table_name]
               WHEN 'columns' THEN [table_name, column_name]
               WHEN 'constraints' THEN [table_name, constraint_type, constraint_name]
               WHEN 'statistics' THEN [table_name, index_name, seq_in_index::VARCHAR]
               WHEN 'partitions' THEN [table_name, partition_name, subpartition_name]
               WHEN 'code' THEN [object_type, object_name]
               ELSE [table_name, column_name, grantee, privilege_type, is_grantable]
           END AS names
    FROM (SELECT *, false AS is_later FROM earlier UNION ALL BY NAME SELECT *, true AS is_later FROM later)
), items AS (
    SELECT server_name, schema_name, relation_name, names,
           any_value(to_json(definitions)) FILTER (NOT is_later) AS was,
           any_value(to_json(definitions)) FILTER (is_later) AS now
    FROM definitions
    WHERE schema_name NOT IN {{system_schemas}}
    GROUP BY ALL
)
SELECT server_name, schema_name, relation_name,
       array_to_string([ifnull(part, '<null>') FOR part IN names], '|') AS item,
       CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'dropped' ELSE 'altered' END AS difference,
       if(difference = 'altered', list_sort([
           field FOR field IN json_keys(was)
           IF field != 'is_later' AND json_extract_string(was, field) IS DISTINCT FROM json_extract_string(now, field)
       ]), []) AS changed_fields
FROM items
WHERE difference != 'altered' OR len(changed_fields) > 0
