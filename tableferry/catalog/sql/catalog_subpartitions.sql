SELECT server_name, schema_name, table_name, partition_name, subpartition_name, 'HASH' AS "type",
       trim(subpartition_expression, '`') AS "key", false AS is_default,
       [(subpartition_position - 1)::VARCHAR] AS "values"
FROM src_partitions
WHERE subpartition_method = 'HASH' AND partition_name || subpartition_name IS NOT NULL
  AND schema_name NOT IN {{system_schemas}}
