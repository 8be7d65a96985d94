-- The user tables that hold rows.
SELECT * FROM src_tables WHERE table_type = 'BASE TABLE' AND schema_name NOT IN {{system_schemas}}
