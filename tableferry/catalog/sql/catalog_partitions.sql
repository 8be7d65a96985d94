SELECT DISTINCT server_name, schema_name, table_name, partition_name, partition_method AS "type",
       trim(partition_expression, '`') AS "key",
       partition_method = 'LIST' AND partition_description IS NULL AS is_default,
       CASE WHEN partition_method = 'HASH' THEN [(partition_position - 1)::VARCHAR]
            WHEN partition_method = 'RANGE' THEN
                [if(row_number() OVER ranges = 1, 'MINVALUE', lag(partition_description) OVER ranges),
                 partition_description]
            WHEN partition_description = '' THEN []
            ELSE string_split(partition_description, ',') END AS "values"
FROM src_partitions
WHERE partition_name IS NOT NULL AND ifnull(subpartition_position, 1) = 1
  AND partition_method IN ('LIST', 'RANGE', 'HASH') AND schema_name NOT IN {{system_schemas}}
WINDOW ranges AS (
    PARTITION BY server_name, schema_name, table_name, partition_method
    ORDER BY partition_position NULLS LAST, partition_name, partition_description NULLS LAST,
             partition_expression NULLS LAST
)
