SELECT server_name, schema_name, table_name, target_name AS index_name, seq_in_index AS "position",
       index_collation IS NOT DISTINCT FROM 'D' AS descend,
       CASE WHEN index_expression IS NULL THEN false
            WHEN NOT lone THEN true
            WHEN index_collation IS NOT NULL THEN NOT descend END AS is_expression,
       left(CASE WHEN index_expression IS NULL THEN parts.column_name
                 WHEN descend AND NOT lone THEN translate(index_expression, '`', '''')
                 ELSE index_expression END, 64) AS column_name
FROM (SELECT *, regexp_full_match(index_expression, '`[^`]*`') AS lone FROM {{visible_index_parts}}) parts
