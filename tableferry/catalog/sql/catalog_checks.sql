WITH member_columns AS (
    SELECT *,
           left(table_name || '_' || column_name || '_' || data_type || '_chk', 64) AS made_name,
           if(regexp_full_match(column_name, '[a-z_][a-z0-9_]*') AND column_name NOT IN {{reserved_words}},
              column_name, '"' || replace(column_name, '"', '""') || '"') AS identifier,
           if(column_type LIKE 'set(%)' AND NOT contains(column_type[5:-2], ')'),
              column_type[5:-2], column_type) AS set_members
    FROM {{base_table_columns}}
), conditions (server_name, schema_name, table_name, constraint_name, condition) AS (
    SELECT server_name, schema_name, named.table_name, constraint_name, declared.check_clause
    FROM src_constraints named JOIN src_constraints declared USING (server_name, schema_name, constraint_name)
    WHERE declared.check_clause IS NOT NULL AND schema_name NOT IN {{system_schemas}}
    UNION ALL
    SELECT server_name, schema_name, table_name, made_name,
           if(data_type = 'enum', '(' || identifier || ' IN ' || column_type[5:] || ')',
              '(string_to_array(' || identifier || ', '','') <@ ARRAY[' || set_members || '])')
    FROM member_columns
    WHERE data_type IN ('enum', 'set')
)
SELECT DISTINCT * EXCLUDE (condition), false AS "deferrable", false AS "deferred", condition FROM conditions
