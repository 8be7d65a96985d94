WITH keyed (table_name, row_id, key_value) AS (
    SELECT 'rentals_by_store', rental_id, store_no::DECIMAL(18, 6) FROM rentals
    UNION ALL
    SELECT 'payments_by_quarter', receipt_no, epoch_key FROM {{partition_key}}
)
SELECT *,
       (SELECT first(partition_name ORDER BY upper_bound, partition_name) FROM {{archive_partitions}} p
        WHERE p.table_name = keyed.table_name AND upper_bound > floor(key_value)::HUGEINT) AS partition_name
FROM keyed
