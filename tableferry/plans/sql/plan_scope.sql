WITH objects (server_name, schema_name, object_kind, object_name, owner) AS (
    SELECT server_name, schema_name, 'TABLE', table_name, table_name FROM {{base_tables}}
    UNION ALL
    SELECT server_name, schema_name, 'SEQUENCE', table_name || '_seq', table_name FROM {{base_tables}}
    WHERE auto_increment_value IS NOT NULL
    UNION ALL
    SELECT server_name, schema_name, object_type, object_name, if(object_type = 'TRIGGER', event_table, NULL)
    FROM src_code
)
SELECT * EXCLUDE (owner), object_kind != 'VIEW' AND NOT ends_with(ifnull(owner, ''), '_log') AS migrate
FROM objects
WHERE schema_name IN ('shop', 'billing', 'logistics')
