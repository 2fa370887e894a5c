-- Every day between the first and last order date.
WITH bounds AS (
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
)
SELECT full_date FROM days
