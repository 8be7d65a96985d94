WITH first_plan AS (
    SELECT plan.*, column_type = 'tinyint(1)' AS is_edited
    FROM {{migrate_prepare}} plan JOIN src_columns USING (server_name, schema_name, table_name, column_name)
), switched_off AS (
    SELECT server_name, schema_name, table_name, true AS is_off FROM {{base_tables}} WHERE suffix(table_name, '_log')
), fresh AS (
    WITH src_columns AS (FROM later_columns), src_tables AS (FROM {{later_rows}} WHERE relation_name = 'tables')
    SELECT plan.*, column_type
    FROM {{migrate_prepare}} plan JOIN src_columns USING (server_name, schema_name, table_name, column_name)
)
SELECT server_name, schema_name, table_name, column_name, fresh.position AS "position",
       if(is_edited, 'boolean', fresh.target_type) AS target_type, fresh.nullable, fresh.default_value,
       is_off IS NULL AS migrate,
       CASE WHEN is_edited IS NULL THEN 'new'
            WHEN is_edited THEN if(column_type = 'tinyint(1)', 'edited', 'conflict')
            WHEN (fresh.position, fresh.target_type, fresh.nullable) = (was.position, was.target_type, was.nullable)
                AND fresh.default_value IS NOT DISTINCT FROM was.default_value THEN 'same'
            ELSE 'changed' END AS state
FROM fresh
LEFT JOIN first_plan was USING (server_name, schema_name, table_name, column_name)
LEFT JOIN switched_off USING (server_name, schema_name, table_name)
