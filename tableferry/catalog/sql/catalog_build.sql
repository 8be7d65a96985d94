WITH built (server_name, schema_name, relation_name) AS (
    SELECT server_name, schema_name, 'schemas' FROM {{catalog_schemas}}
    UNION ALL SELECT server_name, schema_name, 'tables' FROM {{catalog_tables}}
    UNION ALL SELECT server_name, schema_name, 'columns' FROM {{catalog_columns}}
    UNION ALL SELECT server_name, schema_name, 'checks' FROM {{catalog_checks}}
    UNION ALL SELECT server_name, schema_name, 'foreign_keys' FROM {{catalog_foreign_keys}}
    UNION ALL SELECT server_name, schema_name, 'keys' FROM {{catalog_keys}}
    UNION ALL SELECT server_name, schema_name, 'views' FROM {{catalog_views}}
    UNION ALL SELECT server_name, schema_name, 'functions' FROM {{catalog_functions}}
    UNION ALL SELECT server_name, schema_name, 'sequences' FROM {{catalog_sequences}}
    UNION ALL SELECT server_name, schema_name, 'index_columns' FROM {{catalog_index_columns}}
    UNION ALL SELECT server_name, schema_name, 'indexes' FROM {{catalog_indexes}}
    UNION ALL SELECT server_name, schema_name, 'partitions' FROM {{catalog_partitions}}
    UNION ALL SELECT server_name, schema_name, 'subpartitions' FROM {{catalog_subpartitions}}
    UNION ALL SELECT server_name, schema_name, 'triggers' FROM {{catalog_triggers}}
    UNION ALL SELECT server_name, schema_name, 'table_privs' FROM {{catalog_table_privs}}
    UNION ALL SELECT server_name, schema_name, 'column_privs' FROM {{catalog_column_privs}}
    UNION ALL SELECT server_name, schema_name, 'segments' FROM {{catalog_segments}}
    UNION ALL SELECT server_name, schema_name, 'migration_cost_estimate' FROM {{migration_cost_estimate}}
)
SELECT *, count(*) AS n_rows FROM built GROUP BY ALL
