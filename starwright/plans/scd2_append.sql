-- Seeded versions plus one open version per change.
WITH seed AS (
    SELECT row_number() OVER (ORDER BY shipper_id NULLS FIRST, company_name NULLS FIRST, phone NULLS FIRST) AS shipper_key,
           shipper_id, company_name, phone,
           DATE '1999-01-01' AS effective_date, DATE '9999-12-31' AS expiry_date, true AS is_current
    FROM shippers
),
staged AS (
    SELECT row_number() OVER (ORDER BY change_seq) AS changes_key,
           change_seq, changes_id, change_type, change_date, shipper_id, company_name, phone
    FROM shipper_changes
    WHERE change_type IS NULL OR change_type IN ('Update', 'Insert')
)

SELECT * FROM seed
UNION ALL
SELECT (SELECT count(*) FROM seed) + changes_key, shipper_id, company_name, phone, change_date,
       DATE '9999-12-31', true
FROM staged
