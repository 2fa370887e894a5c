-- Accepted changes numbered in arrival order.
WITH staged AS (
    SELECT row_number() OVER (ORDER BY change_seq) AS changes_key,
           change_seq, changes_id, change_type, change_date, shipper_id, company_name, phone
    FROM shipper_changes
    WHERE change_type IS NULL OR change_type IN ('Update', 'Insert')
)
SELECT * FROM staged
