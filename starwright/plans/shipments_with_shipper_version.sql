-- Each 1997 shipment fact row with the shipper version in force on its day.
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
seed AS (
    SELECT row_number() OVER (ORDER BY shipper_id NULLS FIRST, company_name NULLS FIRST, phone NULLS FIRST) AS shipper_key,
           shipper_id, company_name, phone,
           DATE '1997-01-01' AS effective_date, DATE '9999-12-31' AS expiry_date, true AS is_current
    FROM shippers
),
staged AS (
    SELECT row_number() OVER (ORDER BY change_seq) AS changes_key,
           change_seq, changes_id, change_type, change_date, shipper_id, company_name, phone
    FROM shipper_changes
    WHERE change_type IS NULL OR change_type IN ('Update', 'Insert')
),
seeded AS (SELECT count(*) AS n FROM seed),
versions AS (
    SELECT shipper_key, shipper_id, company_name, phone, effective_date, 0 AS pos FROM seed
    UNION ALL
    SELECT seeded.n + s.changes_key, s.shipper_id, s.company_name, s.phone, s.change_date, s.changes_key
    FROM staged s, seeded
),
closer AS (
    SELECT v.shipper_key, min(u.changes_key) AS upd
    FROM versions v JOIN staged u
      ON u.shipper_id = v.shipper_id AND u.change_type = 'Update' AND u.changes_key > v.pos
    GROUP BY v.shipper_key
),
history AS (
    SELECT v.shipper_key, v.shipper_id, v.company_name, v.phone, v.effective_date,
           CASE WHEN c.upd IS NULL THEN DATE '9999-12-31' ELSE u.change_date END AS expiry_date,
           c.upd IS NULL AS is_current
    FROM versions v
    LEFT JOIN closer c ON c.shipper_key = v.shipper_key
    LEFT JOIN staged u ON u.changes_key = c.upd
),
ranked AS (
    SELECT f.*, h.shipper_key AS v_key, h.company_name AS v_company,
           row_number() OVER (PARTITION BY f.product_key, f.customer_key, f.day_key, f.shipper_key
                              ORDER BY h.effective_date DESC NULLS LAST, h.shipper_key DESC NULLS LAST) AS rn
    FROM fact_shipments f
    LEFT JOIN history h
      ON h.shipper_id = f.shipper_id AND h.effective_date <= f.full_date AND f.full_date < h.expiry_date
)
SELECT product_key, customer_key, day_key, shipper_key, product_id, customer_id, full_date, shipper_id,
       quantity_shipped, v_key AS version_shipper_key, v_company AS version_company_name
FROM ranked WHERE rn = 1
