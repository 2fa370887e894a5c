-- Every declared-constraint violation in the sources.
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS "check", customer_id AS row_key, CAST(NULL AS VARCHAR) AS detail FROM customers WHERE customer_id IS NULL
UNION ALL SELECT 'customers', 'company_name', 'not_null', customer_id, NULL FROM customers WHERE company_name IS NULL
UNION ALL SELECT 'employees', 'employee_id', 'not_null', CAST(employee_id AS VARCHAR), NULL FROM employees WHERE employee_id IS NULL
UNION ALL SELECT 'employees', 'last_name', 'not_null', CAST(employee_id AS VARCHAR), NULL FROM employees WHERE last_name IS NULL
UNION ALL SELECT 'employees', 'first_name', 'not_null', CAST(employee_id AS VARCHAR), NULL FROM employees WHERE first_name IS NULL
UNION ALL SELECT 'customers', 'customer_id', 'unique', customer_id, NULL FROM customers
  WHERE customer_id IN (SELECT customer_id FROM customers GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'employees', 'employee_id', 'unique', CAST(employee_id AS VARCHAR), NULL FROM employees
  WHERE employee_id IN (SELECT employee_id FROM employees GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'products', 'product_id', 'unique', CAST(product_id AS VARCHAR), NULL FROM products
  WHERE product_id IN (SELECT product_id FROM products GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'shipper_changes', 'change_type', 'domain', CAST(change_seq AS VARCHAR), change_type FROM shipper_changes
  WHERE change_type NOT IN ('Update', 'Insert')
UNION ALL
SELECT 'customers', 'customer_id', 'length', CAST(customer_id AS VARCHAR), CAST(length(rtrim(customer_id, ' ')) AS VARCHAR)
FROM customers WHERE length(rtrim(customer_id, ' ')) > 5
UNION ALL
SELECT 'customers', 'company_name', 'length', CAST(customer_id AS VARCHAR), CAST(length(rtrim(company_name, ' ')) AS VARCHAR)
FROM customers WHERE length(rtrim(company_name, ' ')) > 40
UNION ALL
SELECT 'employees', 'last_name', 'length', CAST(employee_id AS VARCHAR), CAST(length(rtrim(last_name, ' ')) AS VARCHAR)
FROM employees WHERE length(rtrim(last_name, ' ')) > 20
UNION ALL
SELECT 'employees', 'first_name', 'length', CAST(employee_id AS VARCHAR), CAST(length(rtrim(first_name, ' ')) AS VARCHAR)
FROM employees WHERE length(rtrim(first_name, ' ')) > 10
UNION ALL
SELECT 'employees', 'title', 'length', CAST(employee_id AS VARCHAR), CAST(length(rtrim(title, ' ')) AS VARCHAR)
FROM employees WHERE length(rtrim(title, ' ')) > 30
UNION ALL
SELECT 'products', 'product_name', 'length', CAST(product_id AS VARCHAR), CAST(length(rtrim(product_name, ' ')) AS VARCHAR)
FROM products WHERE length(rtrim(product_name, ' ')) > 40
UNION ALL
SELECT 'shipper_changes', 'company_name', 'length', CAST(change_seq AS VARCHAR), CAST(length(rtrim(company_name, ' ')) AS VARCHAR)
FROM shipper_changes WHERE length(rtrim(company_name, ' ')) > 40
UNION ALL
SELECT 'shipper_changes', 'phone', 'length', CAST(change_seq AS VARCHAR), CAST(length(rtrim(phone, ' ')) AS VARCHAR)
FROM shipper_changes WHERE length(rtrim(phone, ' ')) > 24
