-- The change log applied in arrival order.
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
),
seeded AS (SELECT count(*) AS n FROM seed),
versions AS (
    SELECT shipper_key, shipper_id, company_name, phone, effective_date, 0 AS pos FROM seed
    UNION ALL
    SELECT seeded.n + s.changes_key, s.shipper_id, s.company_name, s.phone, s.change_date, s.changes_key
    FROM staged s, seeded
),
closer AS (
    SELECT v.shipper_key, min(u.changes_key) AS upd
    FROM versions v JOIN staged u
      ON u.shipper_id = v.shipper_id AND u.change_type = 'Update' AND u.changes_key > v.pos
    GROUP BY v.shipper_key
),
history AS (
    SELECT v.shipper_key, v.shipper_id, v.company_name, v.phone, v.effective_date,
           CASE WHEN c.upd IS NULL THEN DATE '9999-12-31' ELSE u.change_date END AS expiry_date,
           c.upd IS NULL AS is_current
    FROM versions v
    LEFT JOIN closer c ON c.shipper_key = v.shipper_key
    LEFT JOIN staged u ON u.changes_key = c.upd
)
SELECT * FROM history
