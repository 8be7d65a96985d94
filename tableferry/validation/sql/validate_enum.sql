SELECT table_name, column_name, row_id, cell AS bad_value, count(*) AS n_rows
FROM {{member_cells}}
WHERE data_type = 'enum' AND NOT list_contains(members, cell)
GROUP BY ALL
