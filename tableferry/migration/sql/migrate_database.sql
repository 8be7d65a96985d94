WITH home AS (FROM {{later_rows}} WHERE server_name = 'db-home' AND schema_name IN ('shop', 'archive')),
src_tables AS (FROM home WHERE relation_name = 'tables'),
src_partitions AS (FROM home WHERE relation_name = 'partitions'),
src_columns AS (FROM later_columns WHERE server_name = 'db-home'),
planned AS (
    SELECT schema_name, table_name, split_part(table_name, '_by_', 1) AS origin,
           origin IN ('films', 'employees', 'rentals', 'payments') AS is_copied
    FROM {{base_tables}}
), planned_columns AS (
    SELECT * REPLACE (if(data_type IN ('geometry', 'multipolygon'), 'geometry', target_type) AS target_type)
    FROM planned JOIN {{typed_columns}} USING (schema_name, table_name)
), typed_cells AS (
    SELECT c.schema_name, c.table_name, c.column_name, target_type, row_no, cell
    FROM planned_columns c JOIN {{business_cells}} b ON b.table_name = origin AND b.column_name = c.column_name
), rejected AS (
    SELECT schema_name, table_name, row_no FROM {{conversion_faults}}
    UNION SELECT 'archive', table_name, row_no FROM {{archive_outcomes}} WHERE outcome != 'stored'
), written AS (
    FROM typed_cells ANTI JOIN rejected USING (schema_name, table_name, row_no)
), links AS (
    SELECT *, row_number() OVER (ORDER BY schema_name, table_name, constraint_name) AS link
    FROM home WHERE relation_name = 'constraints' AND constraint_type = 'FOREIGN KEY'
), parts AS (
    SELECT *, generate_subscripts(key_columns, 1) AS place, unnest(key_columns) AS part FROM links
), ends (link, width, place, is_parent, schema_name, table_name, column_name) AS (
    SELECT link, len(key_columns), place, false, schema_name, table_name, part.column_name FROM parts
    UNION ALL
    SELECT link, len(key_columns), place, true, referenced_schema, referenced_table, part.referenced_column FROM parts
), checked AS (
    SELECT link FROM ends JOIN planned_columns USING (schema_name, table_name, column_name) WHERE is_copied
    GROUP BY link HAVING count(*) = 2 * any_value(width)
), key_values AS (
    SELECT link, is_parent, row_no, list(cell ORDER BY place) AS key_value
    FROM ends JOIN checked USING (link) JOIN written USING (schema_name, table_name, column_name)
    GROUP BY ALL HAVING count(cell) = any_value(width)
), orphans AS (
    SELECT * FROM (FROM key_values WHERE NOT is_parent)
    ANTI JOIN (FROM key_values WHERE is_parent) USING (link, key_value)
    JOIN links USING (link)
), facts AS (
    SELECT schema_name, table_name, list(target_type ORDER BY ordinal_position, column_name) AS types
        FROM planned_columns GROUP BY ALL
    UNION ALL BY NAME SELECT schema_name, table_name, count(DISTINCT row_no) AS n_written FROM written GROUP BY ALL
    UNION ALL BY NAME SELECT schema_name, table_name, 1 AS is_rejected FROM rejected
    UNION ALL BY NAME SELECT schema_name, table_name, 1 AS is_orphan FROM orphans
    UNION ALL BY NAME SELECT schema_name, table_name, 1 AS is_unchecked FROM links ANTI JOIN checked USING (link)
)
SELECT schema_name, table_name, if(is_copied, 'copied', 'failed') AS status, ifnull(max(types), []) AS target_types,
       ifnull(max(n_written), 0) AS rows_written, count(is_rejected) AS rows_rejected, count(is_orphan) AS n_orphans,
       count(is_unchecked)::INT AS n_unchecked
FROM planned LEFT JOIN facts USING (schema_name, table_name)
GROUP BY ALL
