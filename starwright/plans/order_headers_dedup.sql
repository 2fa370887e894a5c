-- One row per distinct order with its number of copies.
SELECT order_id, customer_id, employee_id, order_date, shipped_date, ship_via, CAST(count(*) AS BIGINT) AS repeats
FROM order_headers WHERE order_id IS NOT NULL GROUP BY ALL
