WITH runs (table_name, finished_in) AS (
    VALUES ('employees', 1), ('films', 1), ('payments', 2), ('rentals', 2)
), ids (table_name, id) AS (
    SELECT 'employees', employee_id FROM employees
    UNION ALL SELECT 'films', film_id FROM films
    UNION ALL SELECT 'payments', receipt_no FROM payments
    UNION ALL SELECT 'rentals', rental_id FROM rentals
)
SELECT table_name, finished_in, count(id) AS n_rows, count(DISTINCT id) AS n_ids,
       ifnull(sum(id), 0)::DECIMAL(38, 0) AS id_sum
FROM runs LEFT JOIN ids USING (table_name)
GROUP BY ALL
