-- Order lines the sales fact drops, with the first failed lookup.
WITH lines AS (
    SELECT l.*, o.order_id AS o_id, o.employee_id, o.customer_id, o.order_date,
           p.product_id AS p_id, p.category_id
    FROM order_details l
    LEFT JOIN (SELECT DISTINCT order_id, employee_id, customer_id, order_date FROM order_headers) o
      ON l.order_id = o.order_id
    LEFT JOIN products p ON l.product_id = p.product_id
),
classified AS (
    SELECT order_id, product_id, unit_price, quantity, order_date,
           CASE
             WHEN o_id IS NULL THEN 'no_order'
             WHEN p_id IS NULL THEN 'no_product'
             WHEN NOT EXISTS (SELECT 1 FROM categories c WHERE c.category_id = lines.category_id) THEN 'no_category'
             WHEN NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = lines.employee_id) THEN 'no_employee'
             WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = lines.customer_id) THEN 'no_customer'
             WHEN order_date IS NULL THEN 'no_day'
           END AS reason
    FROM lines
)
SELECT order_id, product_id, unit_price, quantity, reason FROM classified WHERE reason IS NOT NULL
