WITH RECURSIVE grouped AS (
    SELECT [server_name, schema_name, table_name] AS node,
           [server_name, ifnull(lead_schema, schema_name), ifnull(lead_table, table_name)] AS leader
    FROM {{base_tables}} LEFT JOIN {{foreign_key_cycles}} USING (server_name, schema_name, table_name)
), steps AS (
    SELECT DISTINCT c.leader AS upper_group, p.leader AS lower_group
    FROM {{table_edges}} JOIN grouped c ON c.node = child JOIN grouped p ON p.node = parent
    WHERE c.leader != p.leader
), heights (leader, height) AS (
    SELECT leader, 0 FROM grouped
    UNION
    SELECT upper_group, height + 1 FROM heights JOIN steps ON lower_group = leader
)
SELECT node[1] AS server_name, node[2] AS schema_name, node[3] AS table_name, max(height) AS load_level
FROM grouped JOIN heights USING (leader)
GROUP BY ALL
