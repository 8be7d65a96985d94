WITH texts AS (
    SELECT paid_at::DATE AS paid_day,
           [receipt_no::VARCHAR, payment_id::VARCHAR, customer_id::VARCHAR, staff_id::VARCHAR, rental_id::VARCHAR,
            store_no::VARCHAR, till_no::VARCHAR, (amount * 100)::BIGINT::VARCHAR, pay_method,
            epoch_us(paid_at)::VARCHAR] AS parts,
           array_to_string(list_transform(parts, lambda part: ifnull(part, '<null>')), '|') AS row_text
    FROM payments
)
SELECT paid_day, count(*) AS n_rows, sum(('0x' || left(md5(row_text), 15))::BIGINT)::DECIMAL(38, 0) AS checksum
FROM texts
GROUP BY ALL
