WITH planned AS (
    SELECT * FROM {{typed_columns}} WHERE server_name = 'db-home' AND schema_name = 'shop' AND target_type != 'bytea'
), typed_cells AS (
    SELECT * FROM {{business_cells}} JOIN planned USING (table_name, column_name)
), rejected AS (
    SELECT table_name, count(DISTINCT row_no) AS n FROM {{conversion_faults}} GROUP BY ALL
)
SELECT table_name, if(copied.rows_read IS NULL, 'failed', 'copied') AS status,
       (SELECT count(*) FROM planned WHERE planned.table_name = t.table_name)::INT AS n_columns,
       ifnull(copied.rows_read, 0) AS rows_read,
       ifnull(copied.rows_read, 0) - ifnull(n, 0) AS rows_written,
       ifnull(n, 0) AS rows_rejected
FROM {{base_tables}} t LEFT JOIN {{table_copy}} copied USING (table_name) LEFT JOIN rejected USING (table_name)
WHERE server_name = 'db-home' AND schema_name = 'shop'
