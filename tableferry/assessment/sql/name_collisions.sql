WITH objects (server_name, schema_name, name, kind) AS (
    SELECT server_name, schema_name, table_name, if(table_type = 'VIEW', 'view', 'table') FROM src_tables
    WHERE table_type IN ('BASE TABLE', 'VIEW')
    UNION ALL
    SELECT server_name, schema_name, sequence_name, 'sequence' FROM {{catalog_sequences}}
    UNION ALL
    SELECT server_name, schema_name, if(constraint_name = 'PRIMARY', table_name || '_pkey', constraint_name), 'key'
    FROM src_constraints
    WHERE constraint_type IN ('PRIMARY KEY', 'UNIQUE')
    UNION ALL
    SELECT server_name, schema_name, any_value(target_name), 'index' FROM {{visible_index_parts}}
    GROUP BY server_name, schema_name, table_name, index_name
    UNION ALL
    SELECT server_name, schema_name, partition_name, 'partition' FROM src_partitions
    WHERE partition_name IS NOT NULL AND partition_method IN ('LIST', 'RANGE', 'HASH')
    GROUP BY server_name, schema_name, table_name, partition_name
)
SELECT server_name, schema_name, if(kind = 'sequence', name, left(name, 64)) AS target_name,
       count(*) AS n_objects, list(DISTINCT kind ORDER BY kind) AS kinds
FROM objects
WHERE schema_name NOT IN {{system_schemas}}
GROUP BY ALL
HAVING count(*) > 1
