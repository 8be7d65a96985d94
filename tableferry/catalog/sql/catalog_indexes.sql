SELECT DISTINCT server_name, schema_name, table_name, target_name AS index_name, index_type,
       non_unique = 0 AS uniqueness, NULL::VARCHAR AS where_clause
FROM {{visible_index_parts}}
