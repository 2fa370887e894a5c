-- Text longer than its declared width, trailing spaces not counted.
SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS row_key,
       CAST(length(rtrim(customer_id, ' ')) AS INTEGER) AS length, 5 AS max_length
FROM customers WHERE length(rtrim(customer_id, ' ')) > 5
UNION ALL
SELECT 'customers' AS table_name, 'company_name' AS column_name, CAST(customer_id AS VARCHAR) AS row_key,
       CAST(length(rtrim(company_name, ' ')) AS INTEGER) AS length, 40 AS max_length
FROM customers WHERE length(rtrim(company_name, ' ')) > 40
UNION ALL
SELECT 'customers' AS table_name, 'contact_name' AS column_name, CAST(customer_id AS VARCHAR) AS row_key,
       CAST(length(rtrim(contact_name, ' ')) AS INTEGER) AS length, 30 AS max_length
FROM customers WHERE length(rtrim(contact_name, ' ')) > 30
UNION ALL
SELECT 'customers' AS table_name, 'city' AS column_name, CAST(customer_id AS VARCHAR) AS row_key,
       CAST(length(rtrim(city, ' ')) AS INTEGER) AS length, 15 AS max_length
FROM customers WHERE length(rtrim(city, ' ')) > 15
UNION ALL
SELECT 'employees' AS table_name, 'last_name' AS column_name, CAST(employee_id AS VARCHAR) AS row_key,
       CAST(length(rtrim(last_name, ' ')) AS INTEGER) AS length, 20 AS max_length
FROM employees WHERE length(rtrim(last_name, ' ')) > 20
UNION ALL
SELECT 'employees' AS table_name, 'first_name' AS column_name, CAST(employee_id AS VARCHAR) AS row_key,
       CAST(length(rtrim(first_name, ' ')) AS INTEGER) AS length, 10 AS max_length
FROM employees WHERE length(rtrim(first_name, ' ')) > 10
UNION ALL
SELECT 'employees' AS table_name, 'title' AS column_name, CAST(employee_id AS VARCHAR) AS row_key,
       CAST(length(rtrim(title, ' ')) AS INTEGER) AS length, 30 AS max_length
FROM employees WHERE length(rtrim(title, ' ')) > 30
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, CAST(product_id AS VARCHAR) AS row_key,
       CAST(length(rtrim(product_name, ' ')) AS INTEGER) AS length, 40 AS max_length
FROM products WHERE length(rtrim(product_name, ' ')) > 40
UNION ALL
SELECT 'shipper_changes' AS table_name, 'company_name' AS column_name, CAST(change_seq AS VARCHAR) AS row_key,
       CAST(length(rtrim(company_name, ' ')) AS INTEGER) AS length, 40 AS max_length
FROM shipper_changes WHERE length(rtrim(company_name, ' ')) > 40
UNION ALL
SELECT 'shipper_changes' AS table_name, 'phone' AS column_name, CAST(change_seq AS VARCHAR) AS row_key,
       CAST(length(rtrim(phone, ' ')) AS INTEGER) AS length, 24 AS max_length
FROM shipper_changes WHERE length(rtrim(phone, ' ')) > 24
