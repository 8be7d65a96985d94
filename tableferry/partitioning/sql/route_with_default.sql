SELECT employee_id, hired,
       CASE WHEN year(hired) < 2000 THEN 'employees_2000'
            WHEN year(hired) < 2010 THEN 'employees_2010'
            WHEN year(hired) < 2020 THEN 'employees_2020'
            ELSE 'employees_default' END AS partition_name
FROM employees
