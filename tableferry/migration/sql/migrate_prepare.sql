SELECT server_name, schema_name, table_name, column_name, ordinal_position AS "position", target_type,
       is_nullable = 'YES' AS nullable, default_value
FROM {{typed_columns}}
JOIN {{default_normalize}} USING (server_name, schema_name, table_name, column_name)
SEMI JOIN {{base_tables}} USING (server_name, schema_name, table_name)
WHERE schema_name IN ('shop', 'billing', 'logistics') AND target_type != 'bytea'
