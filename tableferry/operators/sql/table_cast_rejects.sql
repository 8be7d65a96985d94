WITH targets (column_name, target_type) AS (
    VALUES ('title', 'varchar(60)'), ('release_year', 'smallint'), ('lang_code', 'char(3)'),
           ('rental_days', 'smallint'), ('rental_rate', 'decimal(4,2)'), ('stock_count', 'integer'),
           ('play_count', 'bigint'), ('score', 'double precision'), ('run_time', 'time'),
           ('released_on', 'date'), ('last_update', 'timestamp')
), typed_cells AS (
    SELECT * FROM {{business_cells}} JOIN targets USING (column_name) WHERE table_name = 'films'
)
SELECT row_id AS film_id, column_name, cell AS raw_value, reason FROM {{conversion_faults}}
