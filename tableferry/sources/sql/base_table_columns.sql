SELECT * FROM src_columns SEMI JOIN {{base_tables}} USING (server_name, schema_name, table_name)
