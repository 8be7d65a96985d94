SELECT * EXCLUDE (column_name) FROM {{carried_grants}} WHERE column_name IS NULL
