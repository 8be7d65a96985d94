WITH RECURSIVE seeds AS (
    SELECT * FROM payments WHERE md5(receipt_no::VARCHAR) < '04'
), rented AS (
    SELECT * FROM rentals SEMI JOIN seeds USING (rental_id)
), staff (id) AS (
    (SELECT staff_id FROM seeds UNION SELECT staff_id FROM rented)
    UNION
    SELECT manager_id FROM employees JOIN staff ON employee_id = id
), chosen (table_name, row_id) AS (
    SELECT 'payments', receipt_no FROM seeds
    UNION ALL SELECT 'rentals', rental_id FROM rented
    UNION ALL SELECT 'films', film_id FROM films SEMI JOIN rented USING (film_id)
    UNION ALL SELECT 'employees', employee_id FROM employees SEMI JOIN staff ON employee_id = id
)
SELECT *, count(*) AS n_rows FROM chosen GROUP BY ALL
