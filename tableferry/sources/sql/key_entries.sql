-- One row per column that a user schema's constraint lists.
SELECT * EXCLUDE (key_columns), unnest(key_columns, recursive := true)
FROM src_constraints
WHERE schema_name NOT IN {{system_schemas}}
