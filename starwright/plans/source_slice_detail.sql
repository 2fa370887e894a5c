-- Order lines in the slice.
WITH source_slice AS (
    SELECT o.order_id, p.product_name, p.category_id, o.order_date, e.title, cu.country,
           l.quantity, l.unit_price
    FROM order_details l
    JOIN (SELECT DISTINCT order_id, employee_id, customer_id, order_date FROM order_headers) o ON l.order_id = o.order_id
    JOIN products p ON l.product_id = p.product_id
    JOIN categories ca ON p.category_id = ca.category_id
    JOIN employees e ON o.employee_id = e.employee_id
    JOIN customers cu ON o.customer_id = cu.customer_id
    WHERE ca.category_name = 'Beverages' AND month(o.order_date) = 4
      AND e.title = 'Sales Representative' AND cu.country IN ('Germany', 'France')
)
SELECT order_id, product_name, category_id, order_date, title, country FROM source_slice
