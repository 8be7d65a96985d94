WITH estimate AS {{migration_cost_estimate}}
SELECT server_name, task_type, count(DISTINCT (server_name, schema_name)) AS n_schemas,
       ifnull(sum(e.migration_hours), 0)::BIGINT AS migration_hours,
       ifnull(sum(e.migration_hours), 0) / nullif((SELECT sum(migration_hours) FROM estimate), 0) AS share
FROM estimate e
GROUP BY CUBE (server_name, task_type)
