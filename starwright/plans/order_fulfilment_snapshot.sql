-- Every order after a later delivery, with its quantity and whether it shipped in time.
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
quantities AS (
    SELECT order_id, CAST(sum(quantity) AS BIGINT) AS quantity FROM later_order_details_applied GROUP BY order_id
)
SELECT o.order_id, customer_id, ship_via AS shipper_id, order_date, required_date, shipped_date, quantity,
       CAST(date_diff('day', order_date, shipped_date) AS INTEGER) AS days_to_ship,
       CASE WHEN shipped_date IS NULL THEN 'open' WHEN shipped_date > required_date THEN 'late' ELSE 'on_time' END AS status
FROM (
    SELECT DISTINCT order_id, customer_id, ship_via, order_date, required_date, shipped_date
    FROM later_order_headers_applied
) o LEFT JOIN quantities q ON o.order_id = q.order_id
