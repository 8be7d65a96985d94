-- Unsigned integers are widened. An unsigned bigint still takes an identity of 64 bits.
WITH declared AS (FROM src_columns), src_columns AS (
    SELECT * REPLACE (
        if(data_type IN ('tinyint', 'smallint', 'mediumint', 'int') AND contains(column_type, 'unsigned'),
           data_type || ' unsigned', data_type) AS data_type
    )
    FROM declared
)
SELECT * EXCLUDE (extra) FROM {{identity_candidates}} WHERE contains(extra, 'auto_increment')
