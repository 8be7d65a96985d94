SELECT server_name, schema_name, table_name, constraint_name, false AS "deferrable", false AS "deferred",
       k.delete_rule, k.column_name, k.ordinal_position AS "position", k.referenced_schema AS remote_schema,
       k.referenced_table AS remote_table, k.referenced_column AS remote_column
FROM {{key_entries}} k
WHERE k.constraint_type = 'FOREIGN KEY' AND remote_column IS NOT NULL
