-- Monthly category dollars before and after a later delivery.
WITH later_order_headers_applied AS (
    SELECT * FROM order_headers a WHERE NOT EXISTS (SELECT 1 FROM later_order_headers b WHERE b.order_id = a.order_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (removed) FROM later_order_headers WHERE NOT removed
),
later_order_details_applied AS (
    SELECT * FROM order_details a WHERE NOT EXISTS (SELECT 1 FROM later_order_details b WHERE b.order_id = a.order_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (removed) FROM later_order_details WHERE NOT removed
),
later_products_applied AS (
    SELECT * FROM products a WHERE NOT EXISTS (SELECT 1 FROM later_products b WHERE b.product_id = a.product_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (removed) FROM later_products WHERE NOT removed
),
later_employees_applied AS (
    SELECT * FROM employees a WHERE NOT EXISTS (SELECT 1 FROM later_employees b WHERE b.employee_id = a.employee_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (removed) FROM later_employees WHERE NOT removed
),
later_customers_applied AS (
    SELECT * FROM customers a WHERE NOT EXISTS (SELECT 1 FROM later_customers b WHERE b.customer_id = a.customer_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (removed) FROM later_customers WHERE NOT removed
),
first_lines AS (
    SELECT p.product_id, e.employee_id, c.customer_id, o.order_date AS full_date, g.category_name,
           l.quantity, l.quantity * l.unit_price AS dollars
    FROM order_details l
    JOIN (SELECT DISTINCT order_id, customer_id, employee_id, order_date FROM order_headers) o ON l.order_id = o.order_id
    JOIN products p ON l.product_id = p.product_id
    JOIN categories g ON p.category_id = g.category_id
    JOIN employees e ON o.employee_id = e.employee_id
    JOIN customers c ON o.customer_id = c.customer_id
    WHERE o.order_date IS NOT NULL
),
second_lines AS (
    SELECT p.product_id, e.employee_id, c.customer_id, o.order_date AS full_date, g.category_name,
           l.quantity, l.quantity * l.unit_price AS dollars
    FROM later_order_details_applied l
    JOIN (SELECT DISTINCT order_id, customer_id, employee_id, order_date FROM later_order_headers_applied) o ON l.order_id = o.order_id
    JOIN later_products_applied p ON l.product_id = p.product_id
    JOIN categories g ON p.category_id = g.category_id
    JOIN later_employees_applied e ON o.employee_id = e.employee_id
    JOIN later_customers_applied c ON o.customer_id = c.customer_id
    WHERE o.order_date IS NOT NULL
),
old AS (
    SELECT CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month, category_name,
           CAST(sum(dollars) AS DECIMAL(38,2)) AS dollars
    FROM first_lines GROUP BY ALL
),
new AS (
    SELECT CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month, category_name,
           CAST(sum(dollars) AS DECIMAL(38,2)) AS dollars
    FROM second_lines GROUP BY ALL
)
SELECT year, month, category_name, old.dollars AS reported_dollars, new.dollars AS restated_dollars,
       CAST(coalesce(new.dollars, 0) - coalesce(old.dollars, 0) AS DECIMAL(38,2)) AS difference
FROM old FULL JOIN new USING (year, month, category_name)
