WITH judged AS (
    SELECT paid_at::DATE AS paid_day,
           payment_id IS NULL OR customer_id IS NULL OR amount IS NULL OR paid_at IS NULL AS has_null,
           amount < 0 AS is_negative,
           pay_method NOT IN ('card', 'cash', 'wallet', 'voucher', 'chèque') AS is_unknown
    FROM payments
)
SELECT paid_day, count(*) AS n_rows, count(*) FILTER (has_null) AS n_null, count(*) FILTER (is_negative) AS n_check,
       count(*) FILTER (is_unknown) AS n_enum, count(*) FILTER (has_null OR is_negative OR is_unknown) AS n_bad
FROM judged
GROUP BY ALL
