-- Every value of the business tables as text. row_no tells repeated rows apart; row_id is the first column.
SELECT 'films' AS table_name, *
FROM (SELECT row_number() OVER (ORDER BY film_id) AS row_no, film_id AS row_id, COLUMNS(*)::VARCHAR FROM films)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no, row_id))))
UNION ALL
SELECT 'employees', *
FROM (
    SELECT row_number() OVER (ORDER BY employee_id) AS row_no, employee_id AS row_id, COLUMNS(*)::VARCHAR
    FROM employees
)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no, row_id))))
UNION ALL
SELECT 'rentals', *
FROM (
    SELECT row_number() OVER (ORDER BY rental_id, extracted_at) AS row_no, rental_id AS row_id, COLUMNS(*)::VARCHAR
    FROM rentals
)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no, row_id))))
UNION ALL
SELECT 'payments', *
FROM (
    SELECT row_number() OVER (ORDER BY receipt_no) AS row_no, receipt_no AS row_id, COLUMNS(*)::VARCHAR
    FROM payments
)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no, row_id))))
