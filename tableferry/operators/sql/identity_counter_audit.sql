WITH ids (table_name, id) AS (
    SELECT 'films', film_id FROM films
    UNION SELECT 'rentals', rental_id FROM rentals
    UNION SELECT 'payments', payment_id FROM payments
)
SELECT table_name, start_value, max(id) AS max_id, count(*) FILTER (id >= start_value) AS n_clashes,
       greatest(start_value, max(id) + 1) AS safe_start
FROM {{identity_starts}} LEFT JOIN ids USING (table_name)
GROUP BY table_name, start_value
