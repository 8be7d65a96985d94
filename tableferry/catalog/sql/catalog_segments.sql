WITH index_pages AS (
    SELECT server_name, schema_name, unnest(index_stats, recursive := true)
    FROM src_tables
    WHERE schema_name NOT IN {{system_schemas}}
), segments (server_name, schema_name, segment_name, segment_type, bytes) AS (
    SELECT server_name, schema_name, table_name, 'TABLE', data_length FROM {{base_tables}}
    UNION ALL
    SELECT server_name, schema_name, table_name, 'INDEX', index_length FROM {{base_tables}}
    WHERE engine_name = 'MyISAM'
    UNION ALL
    SELECT server_name, schema_name, index_name, 'INDEX', sum(16384 * stat_value)::BIGINT FROM index_pages
    WHERE stat_description = 'Number of pages in the index' AND index_name != 'PRIMARY'
    GROUP BY ALL
)
SELECT DISTINCT * FROM segments
