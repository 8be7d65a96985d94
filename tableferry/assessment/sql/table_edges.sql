-- The foreign keys between base tables, each table as a list of server, schema and name.
WITH nodes AS (SELECT [server_name, schema_name, table_name] FROM {{base_tables}})
SELECT DISTINCT [server_name, schema_name, table_name] AS child,
       [server_name, referenced_schema, referenced_table] AS parent
FROM src_constraints
WHERE constraint_type = 'FOREIGN KEY' AND child IN (FROM nodes) AND parent IN (FROM nodes)
