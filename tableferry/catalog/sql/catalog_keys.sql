SELECT server_name, schema_name, table_name,
       left(if(k.constraint_name = 'PRIMARY', table_name || '_pkey', k.constraint_name), 64) AS constraint_name,
       false AS "deferrable", false AS "deferred", k.column_name, k.ordinal_position AS "position",
       k.constraint_type != 'UNIQUE' AS is_primary
FROM {{key_entries}} k
WHERE k.constraint_type IN ('PRIMARY KEY', 'UNIQUE')
