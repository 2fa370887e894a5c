-- Shippers appended by column list to an empty versioned table.
WITH dim_shipper AS (
    SELECT row_number() OVER (ORDER BY shipper_id NULLS FIRST, company_name NULLS FIRST, phone NULLS FIRST) AS shipper_key,
           shipper_id, company_name, phone
    FROM shippers
)
SELECT shipper_key, shipper_id, company_name, phone, CAST(NULL AS DATE) AS effective_date,
       CAST(NULL AS DATE) AS expiry_date, CAST(NULL AS BOOLEAN) AS is_current
FROM dim_shipper
