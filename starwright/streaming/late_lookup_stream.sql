-- The sales fact summed over its natural keys, whatever order its sources arrive in.
SELECT l.product_id, o.employee_id, o.customer_id, o.order_date AS full_date,
       CAST(sum(l.quantity) AS BIGINT) AS quantity_ordered,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS order_dollars
FROM order_details l
JOIN (SELECT DISTINCT order_id, customer_id, employee_id, order_date FROM order_headers) o ON l.order_id = o.order_id
JOIN products p ON l.product_id = p.product_id
JOIN categories g ON p.category_id = g.category_id
JOIN employees e ON o.employee_id = e.employee_id
JOIN customers c ON o.customer_id = c.customer_id
WHERE o.order_date IS NOT NULL
GROUP BY ALL
