-- Product versions after two deliveries; keys follow the product ids.
WITH later_products_applied AS (
    SELECT * FROM products a WHERE NOT EXISTS (SELECT 1 FROM later_products b WHERE b.product_id = a.product_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (removed) FROM later_products WHERE NOT removed
),
first AS (
    SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id, product_name, unit_price, category_id, category_name, description
    FROM products JOIN categories USING (category_id)
),
second AS (
    SELECT product_id, product_name, unit_price, category_id, category_name, description FROM later_products_applied JOIN categories USING (category_id)
),
unchanged AS (
    SELECT f.product_id FROM first f JOIN second s ON f.product_id = s.product_id
    WHERE (f.product_name, f.unit_price, f.category_id, f.category_name, f.description)
          IS NOT DISTINCT FROM (s.product_name, s.unit_price, s.category_id, s.category_name, s.description)
)
SELECT product_key, product_id, product_name, unit_price, category_id, category_name, description, DATE '1999-01-01' AS effective_date,
       CASE WHEN product_id IN (FROM unchanged) THEN DATE '9999-12-31' ELSE DATE '2000-01-01' END AS expiry_date,
       product_id IN (FROM unchanged) AS is_current
FROM first
UNION ALL
SELECT (SELECT count(*) FROM first) + row_number() OVER (ORDER BY product_id), product_id, product_name, unit_price, category_id, category_name, description,
       DATE '2000-01-01', DATE '9999-12-31', true
FROM second WHERE product_id NOT IN (FROM unchanged)
