SELECT server_name, schema_name, table_name, column_name, privilege_type AS privilege, 'root' AS grantor, grantee,
       is_grantable = 'YES' AS grantable
FROM src_grants
WHERE grantee NOT ILIKE '%root%' AND schema_name NOT IN {{system_schemas}}
