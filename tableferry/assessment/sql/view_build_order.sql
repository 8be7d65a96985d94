WITH RECURSIVE views AS (
    SELECT server_name, schema_name, object_name, '`' || schema_name || '`.`' || object_name || '`' AS name,
           ifnull(body_text, '') AS body,
           list_distinct(regexp_extract_all(body, '(?:from|join) \(*(`[^`]*`\.`[^`]*`)', 1)) AS names_read
    FROM {{user_code}}
    WHERE object_type = 'VIEW'
), reads AS (
    SELECT server_name, name AS reader, unnest(names_read) AS name FROM views
), known AS (
    SELECT server_name, name FROM views
    UNION SELECT server_name, '`' || schema_name || '`.`' || table_name || '`' FROM {{base_tables}}
), blocked (server_name, name) AS (
    (SELECT server_name, name FROM views WHERE body = ''
     UNION SELECT server_name, reader FROM reads ANTI JOIN known USING (server_name, name))
    UNION
    SELECT server_name, reader FROM reads JOIN blocked USING (server_name, name)
), heights (server_name, name, height, n_views) AS (
    -- Only a cycle lets a path grow longer than its server has views.
    SELECT server_name, name, 1, count(*) OVER (PARTITION BY server_name) FROM views
    UNION
    SELECT server_name, reader, height + 1, n_views FROM reads JOIN heights USING (server_name, name)
    WHERE height <= 2 * n_views
), levels AS (
    SELECT server_name, name, max(height) AS build_level
    FROM heights ANTI JOIN blocked USING (server_name, name)
    GROUP BY ALL
    HAVING max(height) <= max(n_views)
)
SELECT server_name, schema_name, object_name AS view_name, len(names_read)::INT AS n_references, build_level
FROM views LEFT JOIN levels USING (server_name, name)
