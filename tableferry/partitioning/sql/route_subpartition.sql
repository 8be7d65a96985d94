WITH leaves AS (
    SELECT *, count(*) OVER (PARTITION BY partition_name) AS modulus
    FROM {{archive_partitions}}
    WHERE table_name = 'payments_by_year' AND subpartition_name IS NOT NULL
), ranged AS (
    SELECT receipt_no, paid_at,
           (SELECT first(partition_name ORDER BY upper_bound, partition_name) FROM leaves
            WHERE upper_bound > year(paid_at)) AS partition_name
    FROM payments
)
SELECT *,
       (SELECT min(subpartition_name) FROM leaves
        WHERE leaves.partition_name = ranged.partition_name
          AND subpartition_position = 1 + day(paid_at) % modulus) AS subpartition_name
FROM ranged
