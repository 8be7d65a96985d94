SELECT object_type, server_name, schema_name, object_name,
       count(*) OVER copies AS n_copies, count(DISTINCT server_name) OVER copies AS n_servers,
       strlen(body_text) AS body_bytes, ceil(body_bytes / 512)::INT AS hours_once
FROM {{user_code}}
WHERE object_type IN ('FUNCTION', 'PROCEDURE', 'TRIGGER') AND body_text IS NOT NULL
WINDOW copies AS (PARTITION BY object_type, body_text)
QUALIFY row_number() OVER (copies ORDER BY server_name, schema_name, object_name) = 1
