SELECT server_name, schema_name, table_name || '_seq' AS sequence_name, settings.*,
       auto_increment_value AS last_value
FROM {{base_tables}},
     (VALUES (1, NULL::INT, 1, false, 1)) settings (min_value, max_value, increment_by, cyclical, cache_size)
WHERE last_value IS NOT NULL
