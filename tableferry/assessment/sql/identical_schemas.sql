WITH definitions AS (
    SELECT server_name, schema_name,
           list((table_name, column_name, ordinal_position, column_type, is_nullable, column_default)
                ORDER BY table_name, column_name) AS definition
    FROM {{base_table_columns}}
    GROUP BY ALL
)
SELECT server_name, schema_name, first_value(server_name) OVER alike AS lead_server,
       first_value(schema_name) OVER alike AS lead_schema, count(*) OVER (PARTITION BY definition) AS group_size
FROM definitions
WINDOW alike AS (PARTITION BY definition ORDER BY server_name, schema_name)
