WITH judged AS (
    SELECT table_name, column_name, row_id, cell AS bad_value,
           list_sort(list_distinct(
               list_filter(string_split(cell, ','), lambda item: NOT list_contains(members, item))
           )) AS unknown_items
    FROM {{member_cells}}
    WHERE data_type = 'set' AND cell != ''
)
SELECT *, count(*) AS n_rows FROM judged WHERE len(unknown_items) > 0 GROUP BY ALL
