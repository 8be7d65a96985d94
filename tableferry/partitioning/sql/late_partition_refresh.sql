SELECT ifnull(strftime(paid_at, 'm%Y_%m'), 'm_default') AS partition_name,
       count(*) FILTER (extracted_at < TIMESTAMP '2024-07-01') AS rows_before,
       count(*) AS rows_after,
       ifnull(sum(amount), 0)::DECIMAL(38, 2) AS total_amount,
       bool_or(extracted_at >= TIMESTAMP '2024-07-01') AS refreshed
FROM (SELECT DISTINCT * FROM payments)
GROUP BY ALL
