WITH rates (task_type, task_unit, per_hour) AS (
    VALUES ('tables', 'count', 10), ('data_migration', 'bytes', 26843545600), ('functions', 'characters', 512),
           ('triggers', 'characters', 512), ('views', 'characters', 512)
), items (server_name, schema_name, task_type, amount) AS (
    SELECT server_name, schema_name, unnest(['tables', 'data_migration']), unnest([1, data_length])
    FROM {{base_tables}}
    UNION ALL
    SELECT server_name, schema_name, 'functions', strlen(source) FROM {{catalog_functions}}
    UNION ALL
    SELECT server_name, schema_name, lower(object_type) || 's', ifnull(strlen(body_text), 0) FROM {{user_code}}
    WHERE object_type IN ('VIEW', 'TRIGGER')
)
SELECT server_name, schema_name, task_type, sum(amount)::BIGINT AS task_content, task_unit,
       ((sum(amount) + per_hour - 1) // per_hour)::INT AS migration_hours
FROM items JOIN rates USING (task_type)
GROUP BY server_name, schema_name, task_type, task_unit, per_hour
