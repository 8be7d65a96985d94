SELECT server_name, schema_name FROM src_schemas WHERE schema_name NOT IN {{system_schemas}}
