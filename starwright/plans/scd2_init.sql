-- Every shipper as a current version from 1999-01-01.
WITH seed AS (
    SELECT row_number() OVER (ORDER BY shipper_id NULLS FIRST, company_name NULLS FIRST, phone NULLS FIRST) AS shipper_key,
           shipper_id, company_name, phone,
           DATE '1999-01-01' AS effective_date, DATE '9999-12-31' AS expiry_date, true AS is_current
    FROM shippers
)
SELECT * FROM seed
