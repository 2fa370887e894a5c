-- January 1997 dollars by category and product name, from the source.
WITH source_report AS (
    SELECT c.category_name, p.product_name, CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS order_dollars
    FROM order_details l
    JOIN (SELECT DISTINCT order_id, order_date FROM order_headers) o ON l.order_id = o.order_id
    JOIN products p ON l.product_id = p.product_id
    JOIN categories c ON p.category_id = c.category_id
    WHERE year(o.order_date) = 1997 AND month(o.order_date) = 1
    GROUP BY 1, 2
)
SELECT * FROM source_report
