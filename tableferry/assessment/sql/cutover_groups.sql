WITH RECURSIVE listed AS {{catalog_schemas}}, links AS (
    SELECT DISTINCT server_name, unnest([schema_name, referenced_schema]) AS member,
           unnest([referenced_schema, schema_name]) AS neighbour
    FROM src_constraints
    WHERE constraint_type = 'FOREIGN KEY'
      AND (server_name, schema_name) IN (FROM listed) AND (server_name, referenced_schema) IN (FROM listed)
), tied (server_name, schema_name, member) AS (
    SELECT *, schema_name FROM listed
    UNION
    SELECT server_name, schema_name, neighbour FROM tied JOIN links USING (server_name, member)
), sizes AS (
    SELECT server_name, schema_name AS member, sum(data_length) AS bytes FROM {{base_tables}} GROUP BY ALL
)
SELECT server_name, schema_name, min(member) AS lead_schema, count(*) AS group_size,
       ifnull(sum(bytes), 0)::BIGINT AS group_bytes, ceil(group_bytes / 26843545600)::INT AS copy_hours
FROM tied LEFT JOIN sizes USING (server_name, member)
GROUP BY server_name, schema_name
