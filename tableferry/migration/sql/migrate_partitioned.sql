WITH archived AS (
    SELECT table_name AS target FROM {{base_tables}} WHERE server_name = 'db-home' AND schema_name = 'archive'
), outcomes (table_name, outcome, partition_name, subpartition_name, n) AS (
    SELECT table_name, outcome, partition_name, subpartition_name, 1 FROM {{archive_outcomes}}
    UNION ALL SELECT target, unnest(['unconvertible', 'unroutable']), NULL, NULL, 0 FROM archived
    UNION ALL SELECT 'films_by_key', 'stored', NULL, NULL, 0
    UNION ALL SELECT 'employees', 'stored', 'employees_' || unnest(['2000', '2010', '2020', 'default']), NULL, 0
    UNION ALL SELECT table_name, 'stored', partition_name, subpartition_name, 0 FROM {{archive_partitions}}
        WHERE table_name != 'films_by_key' AND (table_name != 'payments_by_year' OR subpartition_name IS NOT NULL)
)
SELECT * EXCLUDE (n), sum(n)::BIGINT AS n_rows FROM outcomes SEMI JOIN archived ON target = table_name GROUP BY ALL
