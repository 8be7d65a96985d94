SELECT server_name, schema_name, table_name, column_name,
       if(regexp_full_match(column_default, 'CURRENT_TIMESTAMP|-?[0-9]+'), column_default,
          if(contains(column_default, '\'), 'E''', '''')
              || column_default.replace('''', '''''').replace('\', '\\') || '''') AS default_value
FROM src_columns
WHERE schema_name NOT IN {{system_schemas}}
