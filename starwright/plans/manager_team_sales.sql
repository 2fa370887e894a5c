-- Own and team dollars per employee; a team holds everyone below, each member once.
WITH RECURSIVE orders AS (
    SELECT DISTINCT order_id, customer_id, employee_id, order_date FROM order_headers
),
own AS (
    SELECT o.employee_id, sum(l.quantity * l.unit_price) AS dollars
    FROM order_details l
    JOIN orders o ON l.order_id = o.order_id
    JOIN products p ON l.product_id = p.product_id
    JOIN categories g ON p.category_id = g.category_id
    JOIN customers c ON o.customer_id = c.customer_id
    WHERE o.order_date IS NOT NULL
    GROUP BY 1
),
team(manager, member) AS (
    SELECT employee_id, employee_id FROM employees
    UNION
    SELECT t.manager, e.employee_id FROM team t JOIN employees e ON e.reports_to = t.member
),
totals AS (
    SELECT t.manager, count(*) AS team_size, sum(o.dollars) AS dollars
    FROM team t LEFT JOIN own o ON o.employee_id = t.member
    GROUP BY 1
)
SELECT e.employee_id, e.last_name, e.first_name, t.team_size,
       CAST(o.dollars AS DECIMAL(38,2)) AS own_dollars,
       CAST(t.dollars AS DECIMAL(38,2)) AS team_dollars
FROM employees e
JOIN totals t ON t.manager = e.employee_id
LEFT JOIN own o ON o.employee_id = e.employee_id
