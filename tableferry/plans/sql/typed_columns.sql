-- The user schemas' columns with their target and Spark types.
SELECT c.*,
       ifnull(target_form, 'text').replace('<p>', concat(numeric_precision)).replace('<s>', concat(numeric_scale))
           .replace('<n>', concat(character_maximum_length)) AS target_type,
       CASE WHEN spark_form NOT LIKE '%<p>%' THEN spark_form
            WHEN spark_form IS NOT NULL AND numeric_precision <= 38 AND numeric_scale IS NOT NULL
                THEN concat('decimal(', numeric_precision, ',', numeric_scale, ')')
            ELSE 'string' END AS spark_type
FROM src_columns c LEFT JOIN {{type_names}} ON type_name = data_type
WHERE schema_name NOT IN {{system_schemas}}
