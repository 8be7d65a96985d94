WITH hashed AS (
    SELECT *, count(DISTINCT partition_name) OVER () AS modulus
    FROM {{archive_partitions}}
    WHERE table_name = 'payments_by_store'
)
SELECT receipt_no, store_no,
       (SELECT min(partition_name) FROM hashed
        WHERE partition_position = 1 + abs(ifnull(store_no, 0)::BIGINT) % modulus) AS partition_name
FROM payments
