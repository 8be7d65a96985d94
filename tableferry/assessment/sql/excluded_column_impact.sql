WITH uses (server_name, schema_name, table_name, object_kind, object_name, used) AS (
    SELECT server_name, schema_name, table_name, constraint_type, constraint_name,
           unnest([[schema_name, table_name, column_name], [referenced_schema, referenced_table, referenced_column]])
    FROM {{key_entries}}
    UNION
    SELECT server_name, schema_name, table_name, 'INDEX', index_name, [schema_name, table_name, column_name]
    FROM src_statistics
    WHERE index_name != 'PRIMARY'
), excluded AS (
    SELECT server_name, [schema_name, table_name, column_name] AS used
    FROM {{typed_columns}}
    WHERE target_type = 'bytea'
)
SELECT * EXCLUDE (used), count(*) AS n_excluded FROM uses SEMI JOIN excluded USING (server_name, used) GROUP BY ALL
