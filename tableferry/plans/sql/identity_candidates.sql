-- Every primary-key column of a table with a counter, and whether it can take an identity.
WITH candidates AS (
    SELECT c.*, try_cast(t.auto_increment_value::HUGEINT + 1 AS BIGINT) AS start_value,
           MAP {'smallint': 16, 'integer': 32, 'bigint': 64}[target_type] AS bits
    FROM {{typed_columns}} c
    JOIN {{base_tables}} t USING (server_name, schema_name, table_name)
    SEMI JOIN (SELECT * FROM {{key_entries}} WHERE constraint_type = 'PRIMARY KEY')
        USING (server_name, schema_name, table_name, column_name)
    WHERE t.auto_increment_value IS NOT NULL
)
SELECT server_name, schema_name, table_name, column_name, table_name || '_seq' AS sequence_name, start_value,
       CASE WHEN bits IS NULL THEN 'wrong_type'
            WHEN start_value >= 1 AND start_value < (1::HUGEINT << (bits - 1)) THEN 'attached'
            ELSE 'out_of_range' END AS status,
       extra
FROM candidates
