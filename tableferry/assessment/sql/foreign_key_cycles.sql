WITH RECURSIVE edges AS {{table_edges}}, reach (origin, reached) AS (
    SELECT * FROM edges
    UNION
    SELECT origin, parent FROM reach JOIN edges ON child = reached
)
SELECT there.origin[1] AS server_name, there.origin[2] AS schema_name, there.origin[3] AS table_name,
       min(there.reached)[2] AS lead_schema, min(there.reached)[3] AS lead_table, count(*) AS group_size
FROM reach there JOIN reach back ON back.origin = there.reached AND back.reached = there.origin
GROUP BY ALL
