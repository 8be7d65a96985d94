SELECT server_name, schema_name, table_name, column_name,
       c.ordinal_position AS "position",
       c.data_type AS type_name,
       c.character_maximum_length AS "length",
       ifnull(c.numeric_precision, c.datetime_precision) AS "precision",
       c.numeric_scale AS scale,
       c.is_nullable = 'YES' AS nullable,
       c.column_default AS default_value
FROM src_columns c
WHERE schema_name NOT IN {{system_schemas}}
