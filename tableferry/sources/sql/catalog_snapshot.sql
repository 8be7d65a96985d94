WITH counted (server_name, relation_name, n) AS (
    SELECT server_name, 'SCHEMATA', 1 FROM src_schemas
    UNION ALL SELECT server_name, 'TABLES', 1 FROM src_tables
    UNION ALL SELECT server_name, 'innodb_index_stats', len(index_stats) FROM src_tables
    UNION ALL SELECT server_name, 'COLUMNS', 1 FROM src_columns
    UNION ALL SELECT server_name, 'TABLE_CONSTRAINTS', 1 FROM src_constraints
    UNION ALL SELECT server_name, 'CHECK_CONSTRAINTS', 1 FROM src_constraints WHERE constraint_type = 'CHECK'
    UNION ALL SELECT server_name, 'REFERENTIAL_CONSTRAINTS', 1 FROM src_constraints
        WHERE constraint_type = 'FOREIGN KEY'
    UNION ALL SELECT server_name, 'KEY_COLUMN_USAGE', len(key_columns) FROM src_constraints
    UNION ALL SELECT server_name, 'STATISTICS', 1 FROM src_statistics
    UNION ALL SELECT server_name, 'PARTITIONS', 1 FROM src_partitions
    UNION ALL SELECT server_name, 'VIEWS', 1 FROM src_code WHERE object_type = 'VIEW'
    UNION ALL SELECT server_name, 'TRIGGERS', 1 FROM src_code WHERE object_type = 'TRIGGER'
    UNION ALL SELECT server_name, 'ROUTINES', 1 FROM src_code WHERE object_type IN ('FUNCTION', 'PROCEDURE')
    UNION ALL SELECT server_name, 'PARAMETERS', len(params) FROM src_code
    UNION ALL SELECT server_name, if(column_name IS NULL, 'TABLE', 'COLUMN') || '_PRIVILEGES', 1 FROM src_grants
)
SELECT server_name, relation_name, sum(n)::BIGINT AS n_rows FROM counted WHERE n > 0 GROUP BY ALL
