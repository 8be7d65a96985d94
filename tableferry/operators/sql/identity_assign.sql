SELECT receipt_no,
       ifnull(supplied, start_value - 1 + row_number() OVER (PARTITION BY supplied IS NULL ORDER BY receipt_no))
           AS payment_id,
       supplied IS NULL AS assigned
FROM (SELECT DISTINCT receipt_no, payment_id AS supplied FROM payments)
JOIN {{identity_starts}} ON table_name = 'payments'
