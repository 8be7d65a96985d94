WITH levels AS (
    SELECT server_name, schema_name, table_name, 1 AS key_level, partition_method AS method,
           trim(partition_expression, '`') AS source_key, count(DISTINCT partition_name) AS n_partitions
    FROM src_partitions
    WHERE partition_name IS NOT NULL AND partition_method IN ('LIST', 'RANGE', 'HASH')
    GROUP BY ALL
    UNION ALL
    SELECT server_name, schema_name, table_name, 2, subpartition_method, trim(subpartition_expression, '`'),
           count(DISTINCT (partition_name, subpartition_name))
    FROM src_partitions
    WHERE partition_name || subpartition_name IS NOT NULL AND subpartition_method = 'HASH'
    GROUP BY ALL
), calls AS (
    SELECT *, regexp_extract(source_key, '^(\w+)\(`([^`]*)`\)$', ['name', 'argument']) AS called FROM levels
)
SELECT * EXCLUDE (n_partitions, called),
       ifnull('EXTRACT(' || MAP {'unix_timestamp': 'epoch', 'year': 'year', 'to_days': 'day'}[lower(called.name)]
                  || ' FROM ' || called.argument || ')', source_key) AS target_key,
       n_partitions
FROM calls
WHERE schema_name NOT IN {{system_schemas}}
