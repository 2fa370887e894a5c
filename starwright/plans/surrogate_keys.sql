-- Every customer row with its rank in the order of all columns.
SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, company_name NULLS FIRST, contact_name NULLS FIRST, contact_title NULLS FIRST, address NULLS FIRST, city NULLS FIRST, region NULLS FIRST, postal_code NULLS FIRST, country NULLS FIRST, phone NULLS FIRST, fax NULLS FIRST) AS customer_key, * FROM customers
