-- Where each row of each archive table goes.
WITH archived AS (
    SELECT table_name AS target, split_part(table_name, '_by_', 1) AS origin
    FROM {{base_tables}}
    WHERE server_name = 'db-home' AND schema_name = 'archive'
), cells AS (
    SELECT * EXCLUDE (table_name) FROM archived JOIN {{business_cells}} ON table_name = origin
), typed_cells AS (
    SELECT cells.*, target_type
    FROM cells JOIN {{typed_columns}} c ON c.table_name = target AND c.column_name = cells.column_name
    WHERE server_name = 'db-home' AND schema_name = 'archive'
), faulty AS (
    SELECT DISTINCT target, row_no, true AS is_faulty FROM {{conversion_faults}}
), keyed AS (
    -- Rentals are routed by their store; the other tables' labels are looked up by their first column.
    SELECT target, row_no,
           if(origin = 'rentals', max(cell) FILTER (column_name = 'store_no')::BIGINT, row_id) AS lookup
    FROM cells
    GROUP BY target, origin, row_no, row_id
), labels (target, lookup, partition_name, subpartition_name) AS (
    SELECT 'rentals_by_region', store_no, partition_name, NULL FROM {{route_list}}
    UNION SELECT table_name, if(table_name LIKE 'rentals%', key_value::BIGINT, row_id), partition_name, NULL
        FROM {{route_range}}
    UNION SELECT 'payments_by_store', receipt_no, partition_name, NULL FROM {{route_hash}}
    UNION SELECT 'employees', employee_id, partition_name, NULL FROM {{route_with_default}}
    UNION SELECT 'payments_by_year', receipt_no, if(subpartition_name IS NULL, NULL, partition_name),
                 subpartition_name
        FROM {{route_subpartition}}
)
SELECT keyed.target AS table_name, row_no,
       CASE WHEN is_faulty THEN 'unconvertible'
            WHEN labels.target IS NOT NULL AND labels.partition_name IS NULL THEN 'unroutable'
            ELSE 'stored' END AS outcome,
       if(is_faulty, NULL, labels.partition_name) AS partition_name,
       if(is_faulty, NULL, labels.subpartition_name) AS subpartition_name
FROM keyed
LEFT JOIN faulty USING (target, row_no)
LEFT JOIN labels ON labels.target = keyed.target AND labels.lookup IS NOT DISTINCT FROM keyed.lookup
