WITH destinations AS (
    SELECT unnest(['before_2020', 'before_2022', 'before_2024', 'recent', 'unconvertible', 'unroutable'])
               AS destination
), receipts AS (
    SELECT DISTINCT receipt_no, amount,
           CASE WHEN till_no NOT BETWEEN -32768 AND 32767 THEN 'unconvertible'
                WHEN paid_at IS NULL THEN 'unroutable'
                WHEN year(paid_at) < 2020 THEN 'before_2020'
                WHEN year(paid_at) < 2022 THEN 'before_2022'
                WHEN year(paid_at) < 2024 THEN 'before_2024'
                ELSE 'recent' END AS destination
    FROM payments
)
SELECT destination, count(receipt_no) AS n_rows, ifnull(sum(amount), 0)::DECIMAL(38, 2) AS total_amount
FROM destinations LEFT JOIN receipts USING (destination)
GROUP BY ALL
