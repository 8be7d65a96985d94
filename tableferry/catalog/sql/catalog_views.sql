SELECT server_name, schema_name, object_name AS view_name, body_text AS definition
FROM {{user_code}}
WHERE object_type = 'VIEW'
