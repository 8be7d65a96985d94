SELECT server_name, schema_name, table_name, column_name, target_type, spark_type FROM {{typed_columns}}
