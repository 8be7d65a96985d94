WITH stored AS (
    SELECT * FROM payments JOIN (SELECT DISTINCT * EXCLUDE (paid_at) FROM {{route_subpartition}}) USING (receipt_no)
)
SELECT partition_name, subpartition_name, count(receipt_no) AS n_rows,
       ifnull(sum(amount), 0)::DECIMAL(38, 2) AS total_amount
FROM {{archive_partitions}} LEFT JOIN stored USING (partition_name, subpartition_name)
WHERE table_name = 'payments_by_year' AND subpartition_name IS NOT NULL
GROUP BY ALL
