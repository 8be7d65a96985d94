WITH RECURSIVE lost_employees (id, wave) AS (
    SELECT employee_id, 1 FROM employees WHERE manager_id NOT IN (SELECT employee_id FROM employees)
    UNION ALL
    SELECT employee_id, wave + 1 FROM employees JOIN lost_employees ON manager_id = id
), staff AS (
    SELECT employee_id, wave FROM employees LEFT JOIN lost_employees ON id = employee_id
), rental_rows AS (
    SELECT rental_id,
           least(if(r.film_id IS NOT NULL AND f.film_id IS NULL, 1, NULL),
                 if(staff_id IS NOT NULL AND employee_id IS NULL, 1, staff.wave + 1)) AS wave
    FROM rentals r LEFT JOIN films f ON f.film_id = r.film_id LEFT JOIN staff ON employee_id = staff_id
), rental_keys AS (
    SELECT rental_id, if(count(wave) = count(*), max(wave), NULL) AS wave FROM rental_rows GROUP BY rental_id
), removed (table_name, row_id, round_no) AS (
    SELECT 'employees', * FROM staff
    UNION ALL SELECT 'rentals', * FROM rental_rows
    UNION ALL
    SELECT 'payments', receipt_no,
           least(if(p.rental_id IS NOT NULL AND k.rental_id IS NULL, 1, k.wave + 1),
                 if(staff_id IS NOT NULL AND employee_id IS NULL, 1, staff.wave + 1))
    FROM payments p LEFT JOIN rental_keys k ON k.rental_id = p.rental_id LEFT JOIN staff ON employee_id = staff_id
)
SELECT *, count(*) AS n_rows FROM removed WHERE round_no IS NOT NULL GROUP BY ALL
