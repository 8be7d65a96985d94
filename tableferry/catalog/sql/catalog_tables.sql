SELECT server_name, schema_name, table_name FROM {{base_tables}}
