-- At each state of knowledge, an image holds until the next known date unless a later one has its date.
WITH images AS (
    SELECT shipper_id, company_name, phone, DATE '1999-01-01' AS valid_from, CAST(-1e15 AS BIGINT) AS known FROM shippers
    UNION ALL
    SELECT shipper_id, company_name, phone, change_date, change_seq FROM shipper_changes
    WHERE (change_type IS NULL OR change_type IN ('Update', 'Insert')) AND shipper_id IS NOT NULL AND change_date IS NOT NULL
),
held AS (
    SELECT *, lead(known) OVER (PARTITION BY shipper_id, valid_from ORDER BY known) AS replaced FROM images
),
moments AS (
    -- For each image, the moments in its time at which a later date became known.
    SELECT i.shipper_id, i.valid_from, i.known, i.known AS moment FROM held i
    UNION
    SELECT i.shipper_id, i.valid_from, i.known, j.known
    FROM held i JOIN images j ON i.shipper_id = j.shipper_id AND j.valid_from > i.valid_from
         AND j.known > i.known AND (i.replaced IS NULL OR j.known < i.replaced)
),
ends AS (
    SELECT m.shipper_id, m.valid_from, m.known, m.moment, coalesce(min(j.valid_from), DATE '9999-12-31') AS valid_to
    FROM moments m
    LEFT JOIN images j ON j.shipper_id = m.shipper_id AND j.valid_from > m.valid_from AND j.known <= m.moment
    GROUP BY ALL
),
spans AS (
    SELECT shipper_id, valid_from, known, valid_to, min(moment) AS known_from FROM ends GROUP BY ALL
)
SELECT i.shipper_id, i.company_name, i.phone, i.valid_from, s.valid_to,
       nullif(s.known_from, CAST(-1e15 AS BIGINT)) AS known_from,
       coalesce(lead(s.known_from) OVER (PARTITION BY i.shipper_id, i.valid_from, i.known ORDER BY s.known_from), i.replaced) AS known_to
FROM held i JOIN spans s USING (shipper_id, valid_from, known)
