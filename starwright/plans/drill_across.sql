-- Per product: each 1997 fact summed first, then joined.
WITH orders AS (
    SELECT DISTINCT order_id, customer_id, employee_id, order_date, shipped_date, ship_via
    FROM order_headers
),
dim_product AS (
    SELECT row_number() OVER (ORDER BY p.product_id NULLS FIRST, p.product_name NULLS FIRST,
               p.unit_price NULLS FIRST, p.category_id NULLS FIRST, c.category_name NULLS FIRST,
               c.description NULLS FIRST) AS product_key,
           p.product_id, p.product_name, p.unit_price, p.category_id, c.category_name, c.description
    FROM products p JOIN categories c ON p.category_id = c.category_id
),
dim_customer AS (
    SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, company_name NULLS FIRST, contact_name NULLS FIRST, contact_title NULLS FIRST, city NULLS FIRST, region NULLS FIRST, postal_code NULLS FIRST, country NULLS FIRST, phone NULLS FIRST, fax NULLS FIRST) AS customer_key,
           customer_id, company_name, contact_name, contact_title, city, region, postal_code, country, phone, fax
    FROM customers
),
dim_shipper AS (
    SELECT row_number() OVER (ORDER BY shipper_id NULLS FIRST, company_name NULLS FIRST, phone NULLS FIRST) AS shipper_key,
           shipper_id, company_name, phone
    FROM shippers
),
bounds AS (
    SELECT DATE '1997-01-01' AS lo, DATE '1997-12-31' AS hi
),
days AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM bounds
),
dim_day AS (
    SELECT CAST(date_diff('day', b.lo, d.full_date) + 1 AS BIGINT) AS day_key,
           d.full_date,
           strftime(d.full_date, '%B') AS month_name,
           strftime(d.full_date, '%b') AS month_abbr,
           CAST(quarter(d.full_date) AS INTEGER) AS quarter,
           CAST(year(d.full_date) AS INTEGER) AS year,
           'FY' || CAST(year(d.full_date) AS VARCHAR) AS fiscal_period
    FROM days d, bounds b
),
fact_orders AS (
    SELECT p.product_key, c.customer_key, d.day_key, p.product_id, c.customer_id, d.full_date,
           CAST(sum(l.quantity) AS BIGINT) AS quantity_ordered
    FROM order_details l
    JOIN orders o ON l.order_id = o.order_id
    JOIN dim_product p ON l.product_id = p.product_id
    JOIN dim_customer c ON o.customer_id = c.customer_id
    JOIN dim_day d ON o.order_date = d.full_date
    GROUP BY ALL
),
fact_shipments AS (
    SELECT p.product_key, c.customer_key, d.day_key, s.shipper_key,
           p.product_id, c.customer_id, d.full_date, s.shipper_id,
           CAST(sum(l.quantity) AS BIGINT) AS quantity_shipped
    FROM order_details l
    JOIN orders o ON l.order_id = o.order_id
    JOIN dim_product p ON l.product_id = p.product_id
    JOIN dim_customer c ON o.customer_id = c.customer_id
    JOIN dim_day d ON o.order_date = d.full_date
    JOIN dim_shipper s ON o.ship_via = s.shipper_id
    WHERE o.shipped_date IS NOT NULL
    GROUP BY ALL
),
o AS (SELECT product_key, CAST(sum(quantity_ordered) AS BIGINT) AS ordered FROM fact_orders GROUP BY 1),
s AS (SELECT product_key, CAST(sum(quantity_shipped) AS BIGINT) AS shipped FROM fact_shipments GROUP BY 1),
drill AS (
    SELECT coalesce(o.product_key, s.product_key) AS pkey, o.ordered, s.shipped
    FROM o FULL OUTER JOIN s ON o.product_key = s.product_key
)
SELECT d.pkey, p.product_id, d.ordered, d.shipped FROM drill d LEFT JOIN dim_product p ON d.pkey = p.product_key ORDER BY d.pkey
