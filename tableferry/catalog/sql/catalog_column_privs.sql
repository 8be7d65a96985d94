SELECT * FROM {{carried_grants}} WHERE column_name IS NOT NULL
