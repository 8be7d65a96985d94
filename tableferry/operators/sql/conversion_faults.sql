-- The rows of a relation typed_cells, which the including statement defines, whose text in cell doesn't
-- convert to its target_type, each with the reason.
WITH judged AS (
    SELECT *,
           list_transform(regexp_extract_all(target_type, '[0-9]+'), lambda size: size::INT) AS sizes,
           CASE WHEN target_type IN ('smallint', 'integer', 'bigint', 'numeric') THEN '-?[0-9]+'
                WHEN target_type LIKE 'decimal%' THEN '-?[0-9]+(\.[0-9]+)?'
                WHEN target_type IN ('real', 'double precision') THEN '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?'
                WHEN target_type = 'date' THEN '\d{4}-\d\d-\d\d'
                WHEN target_type LIKE 'timestamp%' THEN '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?'
                WHEN target_type LIKE 'time%' THEN '\d\d:\d\d:\d\d' END AS form,
           cell[1:4] != '0000' AND try_cast(cell[1:10] AS DATE) IS NOT NULL AS is_day,
           regexp_matches(cell, '(^| )([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AS is_time,
           CASE WHEN target_type = 'smallint' THEN try_cast(cell AS SMALLINT) IS NOT NULL
                WHEN target_type = 'integer' THEN try_cast(cell AS INTEGER) IS NOT NULL
                WHEN target_type = 'bigint' THEN try_cast(cell AS BIGINT) IS NOT NULL
                WHEN target_type = 'numeric' THEN try_cast(cell AS DECIMAL(20, 0)) IS NOT NULL
                WHEN target_type LIKE 'decimal%' AND len(sizes) = 2 THEN ifnull(
                    abs(try_cast(cell || 'e' || sizes[2] AS DECIMAL(38, 0))) < 10 ** sizes[1], false)
                WHEN target_type = 'double precision' THEN ifnull(isfinite(try_cast(cell AS DOUBLE)), false)
                WHEN target_type = 'real' THEN ifnull(isfinite(try_cast(cell AS REAL)), false)
                WHEN target_type = 'date' THEN is_day
                WHEN target_type LIKE 'timestamp%' THEN is_day AND is_time
                WHEN target_type LIKE 'time%' THEN is_time END AS fits,
           CASE WHEN target_type LIKE '%char(%' AND length(cell) > sizes[1] THEN 'too_long'
                WHEN NOT regexp_full_match(cell, form) THEN 'malformed'
                WHEN NOT fits THEN 'out_of_range' END AS reason
    FROM typed_cells
    WHERE cell IS NOT NULL
)
SELECT * FROM judged WHERE reason IS NOT NULL
