-- The discrete quantiles of days from order to shipment, per shipper and month.
WITH orders AS (
    SELECT DISTINCT order_id, ship_via, order_date, shipped_date FROM order_headers
    WHERE order_date IS NOT NULL AND shipped_date IS NOT NULL
)
SELECT ship_via AS shipper_id, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(*) AS orders,
       CAST(quantile_disc(shipped_date - order_date, 0.5) AS INTEGER) AS median_days,
       CAST(quantile_disc(shipped_date - order_date, 0.9) AS INTEGER) AS p90_days,
       CAST(quantile_disc(shipped_date - order_date, 0.99) AS INTEGER) AS p99_days
FROM orders
GROUP BY ALL
