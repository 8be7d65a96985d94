SELECT * FROM src_code WHERE schema_name NOT IN {{system_schemas}}
