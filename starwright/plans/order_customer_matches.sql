-- Every customer row compared with every order that has no known customer.
WITH orders AS (
    SELECT DISTINCT order_id, customer_id, ship_name, ship_address, ship_city, ship_postal_code FROM order_headers
    WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers)
),
scores AS (
    SELECT o.order_id, c.customer_id,
           max(coalesce(CAST(lower(trim(ship_name)) = lower(trim(company_name)) AND trim(ship_name) <> '' AS INTEGER), 0)
             + coalesce(CAST(lower(trim(ship_address)) = lower(trim(address)) AND trim(address) <> '' AS INTEGER), 0)
             + coalesce(CAST(lower(trim(ship_city)) = lower(trim(city)) AND trim(city) <> '' AS INTEGER), 0)
             + coalesce(CAST(lower(trim(ship_postal_code)) = lower(trim(postal_code)) AND trim(postal_code) <> '' AS INTEGER), 0)) AS score
    FROM orders o, customers c
    GROUP BY ALL
),
best AS (
    SELECT order_id, score, min(customer_id) AS customer_id, count(*) AS n FROM scores WHERE score >= 3 GROUP BY order_id, score
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY score DESC) = 1
),
dollars AS (
    SELECT order_id, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS order_dollars FROM order_details GROUP BY 1
)
SELECT o.order_id, o.customer_id, CASE WHEN b.n = 1 THEN b.customer_id END AS matched_customer_id,
       CAST(b.score AS INTEGER) AS agreements, d.order_dollars
FROM orders o LEFT JOIN best b USING (order_id) LEFT JOIN dollars d USING (order_id)
