SELECT server_name, schema_name, table_name,
       list(column_name ORDER BY ordinal_position, column_name) AS column_names,
       list(target_type ORDER BY ordinal_position, column_name) AS target_types,
       list(is_nullable = 'YES' ORDER BY ordinal_position, column_name) AS nullables,
       32767 AS max_blob_size
FROM {{typed_columns}} SEMI JOIN {{base_tables}} USING (server_name, schema_name, table_name)
GROUP BY ALL
