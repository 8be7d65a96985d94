WITH installs AS {{catalog_schemas}}, present AS (
    SELECT * FROM {{base_table_columns}} SEMI JOIN installs USING (server_name, schema_name)
), everywhere AS (
    SELECT server_name, schema_name, table_name, column_name,
           ifnull(column_type || if(is_nullable = 'YES', ' NULL', ' NOT NULL'), 'absent') AS found
    FROM installs
    JOIN (SELECT DISTINCT schema_name, table_name, column_name FROM present) USING (schema_name)
    LEFT JOIN present USING (server_name, schema_name, table_name, column_name)
), majority AS (
    SELECT schema_name, table_name, column_name, found AS usual, count(*) AS n_usual
    FROM everywhere
    GROUP BY schema_name, table_name, column_name, found
    QUALIFY row_number() OVER (PARTITION BY schema_name, table_name, column_name ORDER BY count(*) DESC, found) = 1
)
SELECT * FROM everywhere JOIN majority USING (schema_name, table_name, column_name) WHERE found != usual
