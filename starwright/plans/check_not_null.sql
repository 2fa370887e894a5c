-- NULLs in required columns.
SELECT 'customers' AS table_name, 'customer_id' AS column_name, customer_id AS row_key FROM customers WHERE customer_id IS NULL
UNION ALL SELECT 'customers', 'company_name', customer_id FROM customers WHERE company_name IS NULL
UNION ALL SELECT 'employees', 'employee_id', CAST(employee_id AS VARCHAR) FROM employees WHERE employee_id IS NULL
UNION ALL SELECT 'employees', 'last_name', CAST(employee_id AS VARCHAR) FROM employees WHERE last_name IS NULL
UNION ALL SELECT 'employees', 'first_name', CAST(employee_id AS VARCHAR) FROM employees WHERE first_name IS NULL
