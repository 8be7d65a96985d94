SELECT *, left(table_name || '_' || index_name, 64) AS target_name
FROM src_statistics
WHERE index_name != 'PRIMARY' AND ifnull(is_visible, 'YES') = 'YES' AND schema_name NOT IN {{system_schemas}}
