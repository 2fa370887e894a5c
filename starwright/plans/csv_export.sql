-- The product report as text, money with two decimals.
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
dim_employee AS (
    SELECT row_number() OVER (ORDER BY employee_id NULLS FIRST, last_name NULLS FIRST, first_name NULLS FIRST, title NULLS FIRST, title_of_courtesy NULLS FIRST, birth_date NULLS FIRST, hire_date NULLS FIRST, address NULLS FIRST, city NULLS FIRST, region NULLS FIRST, postal_code NULLS FIRST, country NULLS FIRST, home_phone NULLS FIRST, reports_to NULLS FIRST) AS employee_key,
           employee_id, last_name, first_name, title, title_of_courtesy, birth_date, hire_date, address, city, region, postal_code, country, home_phone, reports_to
    FROM employees
),
dim_customer AS (
    SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, company_name NULLS FIRST, contact_name NULLS FIRST, contact_title NULLS FIRST, city NULLS FIRST, region NULLS FIRST, postal_code NULLS FIRST, country NULLS FIRST, phone NULLS FIRST, fax NULLS FIRST) AS customer_key,
           customer_id, company_name, contact_name, contact_title, city, region, postal_code, country, phone, fax
    FROM customers
),
bounds AS (
    SELECT min(order_date) AS lo, max(order_date) AS hi FROM order_headers
),
days AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date
    FROM bounds WHERE lo IS NOT NULL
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
fact_sales AS (
    SELECT p.product_key, e.employee_key, c.customer_key, d.day_key,
           p.product_id, e.employee_id, c.customer_id, d.full_date,
           CAST(sum(l.quantity) AS BIGINT) AS quantity_ordered,
           CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS order_dollars
    FROM order_details l
    JOIN orders o ON l.order_id = o.order_id
    JOIN dim_product p ON l.product_id = p.product_id
    JOIN dim_employee e ON o.employee_id = e.employee_id
    JOIN dim_customer c ON o.customer_id = c.customer_id
    JOIN dim_day d ON o.order_date = d.full_date
    GROUP BY ALL
),
star_report AS (
    SELECT p.category_name, p.product_name, CAST(sum(f.order_dollars) AS DECIMAL(38,2)) AS order_dollars
    FROM fact_sales f
    JOIN dim_day d ON f.day_key = d.day_key
    JOIN dim_product p ON f.product_key = p.product_key
    WHERE d.year = 1997 AND month(d.full_date) = 1
    GROUP BY 1, 2
)
SELECT category_name, product_name, CAST(order_dollars AS VARCHAR) AS order_dollars FROM star_report
