SELECT if(year(paid_at) < 2022, 'before_2022', 'before_2024') AS partition_name, store_no, count(*) AS n_rows,
       ifnull(sum(amount), 0)::DECIMAL(38, 2) AS total_amount
FROM payments
WHERE paid_at >= TIMESTAMP '2021-10-01' AND paid_at < TIMESTAMP '2022-04-01'
GROUP BY ALL
