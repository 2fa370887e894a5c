-- Seeded versions closed at their shipper's first update.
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

SELECT v.shipper_key, v.shipper_id, v.company_name, v.phone, v.effective_date,
       CASE WHEN u.changes_key IS NULL THEN v.expiry_date ELSE u.change_date END AS expiry_date,
       u.changes_key IS NULL AS is_current
FROM seed v
LEFT JOIN (SELECT shipper_id, min(changes_key) AS k FROM staged WHERE change_type = 'Update' GROUP BY 1) f
  ON f.shipper_id = v.shipper_id
LEFT JOIN staged u ON u.changes_key = f.k
