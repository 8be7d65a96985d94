SELECT 'films' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM films
UNION ALL SELECT 'employees', count(*), count(*) FROM employees
UNION ALL SELECT 'rentals', count(*), count(*) FROM rentals
UNION ALL SELECT 'payments', count(*), count(*) FROM payments
