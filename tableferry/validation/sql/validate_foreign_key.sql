WITH cells AS {{business_cells}}, parts AS (
    SELECT table_name, constraint_name, delete_rule, referenced_table, len(key_columns) AS width,
           generate_subscripts(key_columns, 1) AS place, unnest(key_columns, recursive := true)
    FROM src_constraints
    WHERE server_name = 'db-home' AND schema_name = 'shop' AND constraint_type = 'FOREIGN KEY'
), children AS (
    SELECT table_name, constraint_name, delete_rule, row_no, row_id, list(cell ORDER BY place) AS key_value
    FROM parts JOIN cells USING (table_name, column_name)
    GROUP BY ALL
    HAVING count(cell) = any_value(width)
), parents AS (
    SELECT parts.table_name, constraint_name, row_no, list(cell ORDER BY place) AS key_value
    FROM parts JOIN cells ON cells.table_name = referenced_table AND cells.column_name = referenced_column
    GROUP BY ALL
    HAVING count(*) = any_value(width)
)
SELECT table_name, constraint_name, row_id, delete_rule, count(*) AS n_rows
FROM children
SEMI JOIN parents checkable USING (table_name, constraint_name)
ANTI JOIN parents USING (table_name, constraint_name, key_value)
GROUP BY ALL
