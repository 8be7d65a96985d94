WITH types AS (
    SELECT server_name, schema_name, table_name, map(list(column_name), list(target_type)) AS type_of
    FROM {{typed_columns}}
    GROUP BY ALL
), unique_sets AS (
    SELECT server_name, schema_name, table_name, list(DISTINCT column_name ORDER BY column_name) AS names
    FROM {{key_entries}}
    WHERE constraint_type IN ('PRIMARY KEY', 'UNIQUE')
    GROUP BY server_name, schema_name, table_name, constraint_name, constraint_type
), parents (server_name, referenced_schema, referenced_table, parent_types, unique_names, found) AS (
    SELECT server_name, schema_name, table_name, any_value(type_of), list(names), true
    FROM {{base_tables}}
    LEFT JOIN types USING (server_name, schema_name, table_name)
    LEFT JOIN unique_sets USING (server_name, schema_name, table_name)
    GROUP BY server_name, schema_name, table_name
), compared AS (
    SELECT *,
           list_transform(key_columns, lambda k: type_of[k.column_name] = parent_types[k.referenced_column]) AS alike,
           list_sort(list_distinct(list_transform(key_columns, lambda k: k.referenced_column))) AS wanted
    FROM src_constraints
    LEFT JOIN types USING (server_name, schema_name, table_name)
    LEFT JOIN parents USING (server_name, referenced_schema, referenced_table)
    WHERE constraint_type = 'FOREIGN KEY' AND schema_name NOT IN {{system_schemas}}
)
SELECT server_name, schema_name, table_name, constraint_name, referenced_schema, referenced_table,
       CASE WHEN found IS NULL THEN 'missing_table'
            WHEN ifnull(len(alike), 0) = 0 OR list_count(alike) < len(alike) THEN 'missing_column'
            WHEN NOT list_contains(unique_names, wanted) THEN 'not_unique'
            WHEN list_contains(alike, false) THEN 'type_mismatch' END AS defect
FROM compared
WHERE defect IS NOT NULL
