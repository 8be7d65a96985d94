WITH earlier AS (
    SELECT table_name, column_name, target_type AS earlier_type FROM {{migrate_prepare}}
    WHERE server_name = 'db-home' AND schema_name = 'shop'
), src_columns AS (
    FROM later_columns WHERE server_name = 'db-home' AND schema_name = 'shop'
), src_tables AS (
    FROM {{later_rows}} WHERE relation_name = 'tables'
), later AS (
    FROM {{typed_columns}} WHERE target_type != 'bytea'
), typed_cells AS (
    SELECT * FROM {{business_cells}} JOIN later USING (table_name, column_name)
), stored_values AS (
    SELECT table_name, column_name, count(cell) AS n_values
    FROM typed_cells ANTI JOIN {{conversion_faults}} USING (table_name, row_no)
    GROUP BY ALL
), usable_defaults AS (
    WITH typed_cells AS (
        SELECT *, if(column_default = 'CURRENT_TIMESTAMP', '2025-03-01 00:00:00', column_default) AS cell FROM later
    )
    SELECT table_name, column_name, cell
    FROM typed_cells ANTI JOIN {{conversion_faults}} USING (table_name, column_name)
)
SELECT table_name, column_name,
       CASE WHEN earlier_type IS NULL THEN 'added' WHEN target_type IS NULL THEN 'dropped'
            WHEN earlier_type = target_type THEN 'kept' ELSE 'retyped' END AS alteration,
       target_type, rows_written AS n_rows,
       if(target_type IS NULL, NULL, ifnull(stored_values.n_values, if(cell IS NULL, 0, rows_written))) AS n_values
FROM (SELECT * FROM earlier FULL JOIN later USING (table_name, column_name))
JOIN {{migrate_schema}} USING (table_name)
LEFT JOIN stored_values USING (table_name, column_name)
LEFT JOIN usable_defaults USING (table_name, column_name)
WHERE status = 'copied'
