WITH dropped (server_name, schema_name, table_name, reason, item) AS (
    SELECT server_name, schema_name, NULL, 'no_parameters', function_name
    FROM (SELECT *, object_name AS function_name FROM src_code WHERE object_type IN ('FUNCTION', 'PROCEDURE'))
    ANTI JOIN {{catalog_functions}} USING (server_name, schema_name, function_name)
    UNION SELECT server_name, schema_name, table_name, 'partition_method', partition_method FROM src_partitions
    WHERE partition_method NOT IN ('LIST', 'RANGE', 'HASH')
    UNION SELECT server_name, schema_name, table_name, 'subpartition_method', subpartition_method FROM src_partitions
    WHERE subpartition_method != 'HASH'
    UNION SELECT server_name, schema_name, table_name, 'invisible_index', index_name FROM src_statistics
    WHERE index_name != 'PRIMARY' AND is_visible != 'YES'
    UNION SELECT server_name, schema_name, table_name, 'update_rule', constraint_name FROM src_constraints
    WHERE constraint_type = 'FOREIGN KEY' AND update_rule NOT IN ('RESTRICT', 'NO ACTION')
    UNION SELECT server_name, schema_name, table_name, 'hidden_grantee', grantee FROM src_grants
    WHERE grantee ILIKE '%root%' AND grantee NOT LIKE '''root''@%'
)
SELECT * FROM dropped WHERE schema_name NOT IN {{system_schemas}}
