-- The plain shipper dimension.
WITH dim_shipper AS (
    SELECT row_number() OVER (ORDER BY shipper_id NULLS FIRST, company_name NULLS FIRST, phone NULLS FIRST) AS shipper_key,
           shipper_id, company_name, phone
    FROM shippers
)
SELECT * FROM dim_shipper
