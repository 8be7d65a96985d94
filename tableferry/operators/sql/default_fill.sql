WITH defaults AS (
    SELECT map_from_entries(list((
               column_name, if(column_default = 'CURRENT_TIMESTAMP', '2025-03-01 00:00:00', column_default)
           ))) AS given
    FROM src_columns
    WHERE server_name = 'db-home' AND schema_name = 'shop' AND table_name = 'payments'
)
SELECT receipt_no, amount, pay_method, given['currency'] AS currency, try_cast(given['fee'] AS DECIMAL(4, 2)) AS fee,
       given['memo'] AS memo, try_cast(given['booked_at'] AS TIMESTAMP) AS booked_at
FROM payments, defaults
