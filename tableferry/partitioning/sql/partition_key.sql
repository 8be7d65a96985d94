SELECT receipt_no, store_no AS plain_key,
       (epoch_us(paid_at)::DECIMAL(24, 0) * 0.000001)::DECIMAL(18, 6) AS epoch_key,
       year(paid_at)::INT AS year_key, day(paid_at)::INT AS day_key,
       (paid_at::DATE - DATE '1970-01-01' + 719528)::INT AS source_day_key
FROM payments
