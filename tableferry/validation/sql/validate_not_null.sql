SELECT table_name, column_name, row_id, count(*) AS n_rows
FROM {{shop_cells}}
WHERE is_nullable = 'NO' AND cell IS NULL
GROUP BY ALL
