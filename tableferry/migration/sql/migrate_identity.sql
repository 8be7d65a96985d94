SELECT * EXCLUDE (extra) FROM {{identity_candidates}} WHERE NOT ends_with(table_name, '_draft')
