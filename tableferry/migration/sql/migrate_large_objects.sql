WITH typed_cells AS (
    SELECT * FROM {{business_cells}} JOIN {{typed_columns}} USING (table_name, column_name)
    WHERE server_name = 'db-home' AND schema_name = 'shop' AND table_name = 'films'
        AND column_name NOT IN ('poster', 'flag_bits')
), long_texts AS (
    SELECT row_id FROM typed_cells WHERE strlen(cell) > if(column_name = 'synopsis', 65535, 32767)
)
SELECT film_id,
       CASE WHEN film_id IN (FROM long_texts) OR greatest(octet_length(poster), octet_length(flag_bits)) > 32767
                THEN 'oversize'
            WHEN film_id IN (SELECT row_id FROM {{conversion_faults}}) THEN 'unconvertible'
            ELSE 'stored' END AS outcome,
       poster, synopsis
FROM films
