-- Ten customer columns plus a key.
WITH dim_customer AS (
    SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, company_name NULLS FIRST, contact_name NULLS FIRST, contact_title NULLS FIRST, city NULLS FIRST, region NULLS FIRST, postal_code NULLS FIRST, country NULLS FIRST, phone NULLS FIRST, fax NULLS FIRST) AS customer_key,
           customer_id, company_name, contact_name, contact_title, city, region, postal_code, country, phone, fax
    FROM customers
)
SELECT * FROM dim_customer
