WITH types AS (
    SELECT 'films' AS table_name, column_name, column_type FROM (DESCRIBE films)
    UNION ALL SELECT 'employees', column_name, column_type FROM (DESCRIBE employees)
    UNION ALL SELECT 'rentals', column_name, column_type FROM (DESCRIBE rentals)
    UNION ALL SELECT 'payments', column_name, column_type FROM (DESCRIBE payments)
)
SELECT table_name, column_name, count(row_no) AS n_rows, count(row_no) - count(cell) AS n_nulls,
       max(length(cell)) FILTER (column_type = 'VARCHAR') AS max_chars,
       max(CASE column_type WHEN 'VARCHAR' THEN strlen(cell) WHEN 'BLOB' THEN octet_length(cell::BLOB) END)
           AS max_bytes,
       min(try_cast(cell AS BIGINT)) FILTER (column_type IN ('INTEGER', 'BIGINT')) AS min_value,
       max(try_cast(cell AS BIGINT)) FILTER (column_type IN ('INTEGER', 'BIGINT')) AS max_value
FROM types LEFT JOIN {{business_cells}} USING (table_name, column_name)
GROUP BY ALL
