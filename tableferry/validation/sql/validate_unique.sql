WITH declared AS (
    SELECT table_name, constraint_name, constraint_type = 'PRIMARY KEY' AS is_primary,
           list_transform(key_columns, lambda entry: entry.column_name) AS names
    FROM src_constraints
    WHERE server_name = 'db-home' AND schema_name = 'shop' AND constraint_type IN ('PRIMARY KEY', 'UNIQUE')
), indexed AS (
    SELECT table_name, index_name AS constraint_name, false, list(column_name)
    FROM src_statistics
    WHERE server_name = 'db-home' AND schema_name = 'shop' AND non_unique = 0
    GROUP BY ALL
), parts AS (
    SELECT *, unnest(names) AS column_name
    FROM (FROM declared UNION ALL FROM indexed ANTI JOIN declared USING (table_name, constraint_name))
), keyed AS (
    SELECT table_name, constraint_name, is_primary, row_no, row_id,
           list(cell ORDER BY column_name) AS key_value, count(cell) < count(*) AS has_null
    FROM parts JOIN {{business_cells}} USING (table_name, column_name)
    GROUP BY ALL
    HAVING count(*) = len(any_value(names))
), offending AS (
    SELECT * FROM keyed
    QUALIFY if(has_null, is_primary, count(*) OVER (PARTITION BY table_name, constraint_name, key_value) > 1)
)
SELECT table_name, constraint_name, row_id, count(*) AS n_rows FROM offending GROUP BY ALL
