WITH risks AS (
    SELECT server_name, schema_name, table_name, column_name,
           unnest([
               CASE WHEN data_type IN ('smallint', 'int', 'bigint') AND column_type LIKE '%unsigned%'
                    THEN 'unsigned_overflow' END,
               CASE WHEN data_type IN ('decimal', 'dec', 'numeric', 'fixed') AND numeric_precision > 38
                    THEN 'wide_decimal' END,
               CASE WHEN data_type = 'time' THEN 'time_range' END,
               CASE WHEN target_type = 'text'
                     AND ifnull(data_type, '') NOT IN ('tinytext', 'text', 'mediumtext', 'longtext', 'enum', 'set')
                    THEN 'untranslated' END,
               CASE WHEN data_type IN ('date', 'datetime', 'timestamp') AND column_default LIKE '0000-00-00%'
                    THEN 'zero_date_default' END
           ]) AS risk,
           column_type, target_type
    FROM {{typed_columns}} SEMI JOIN {{base_tables}} USING (server_name, schema_name, table_name)
)
SELECT * FROM risks WHERE risk IS NOT NULL
