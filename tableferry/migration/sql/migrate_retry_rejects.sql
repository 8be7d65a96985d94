WITH first_run AS {{migrate_schema}}, widened AS (
    SELECT table_name, column_name, ifnull(target_form, target_type) AS target_type
    FROM {{typed_columns}}
    LEFT JOIN {{type_names}} ON type_name = data_type || ' unsigned' AND contains(column_type, 'unsigned')
    WHERE server_name = 'db-home' AND schema_name = 'shop'
), typed_cells AS (
    SELECT * FROM {{business_cells}} JOIN widened USING (table_name, column_name)
), still_rejected AS (
    SELECT table_name, count(DISTINCT row_no) AS n FROM {{conversion_faults}} GROUP BY ALL
)
SELECT table_name, first_run.rows_rejected - ifnull(n, 0) AS rows_recovered, ifnull(n, 0) AS rows_rejected,
       rows_read - ifnull(n, 0) AS rows_written
FROM first_run LEFT JOIN still_rejected USING (table_name)
WHERE status = 'copied'
