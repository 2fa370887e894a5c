-- Both states of every order compared in full.
WITH old_headers AS (SELECT DISTINCT * FROM order_headers),
new_headers AS (
    SELECT DISTINCT * FROM order_headers WHERE order_id NOT IN (SELECT order_id FROM later_order_headers)
    UNION
    SELECT DISTINCT * EXCLUDE (removed) FROM later_order_headers WHERE NOT removed
),
headers AS (
    SELECT coalesce(o.order_id, n.order_id) AS order_id,
           CASE WHEN o.order_id IS NULL THEN 'added' WHEN n.order_id IS NULL THEN 'removed' ELSE 'both' END AS side,
           list_filter([
               CASE WHEN o.customer_id IS DISTINCT FROM n.customer_id THEN 'customer_id' END,
               CASE WHEN o.employee_id IS DISTINCT FROM n.employee_id THEN 'employee_id' END,
               CASE WHEN o.freight IS DISTINCT FROM n.freight THEN 'freight' END,
               CASE WHEN o.order_date IS DISTINCT FROM n.order_date THEN 'order_date' END,
               CASE WHEN o.required_date IS DISTINCT FROM n.required_date THEN 'required_date' END,
               CASE WHEN o.ship_address IS DISTINCT FROM n.ship_address THEN 'ship_address' END,
               CASE WHEN o.ship_city IS DISTINCT FROM n.ship_city THEN 'ship_city' END,
               CASE WHEN o.ship_country IS DISTINCT FROM n.ship_country THEN 'ship_country' END,
               CASE WHEN o.ship_name IS DISTINCT FROM n.ship_name THEN 'ship_name' END,
               CASE WHEN o.ship_postal_code IS DISTINCT FROM n.ship_postal_code THEN 'ship_postal_code' END,
               CASE WHEN o.ship_region IS DISTINCT FROM n.ship_region THEN 'ship_region' END,
               CASE WHEN o.ship_via IS DISTINCT FROM n.ship_via THEN 'ship_via' END,
               CASE WHEN o.shipped_date IS DISTINCT FROM n.shipped_date THEN 'shipped_date' END
           ], lambda x: x IS NOT NULL) AS changed
    FROM old_headers o FULL JOIN new_headers n ON o.order_id = n.order_id
),
new_lines AS (
    SELECT * FROM order_details WHERE order_id NOT IN (SELECT order_id FROM later_order_details)
    UNION ALL
    SELECT * EXCLUDE (removed) FROM later_order_details WHERE NOT removed
),
gone AS (SELECT order_id, count(*) AS n FROM (SELECT * FROM order_details EXCEPT ALL SELECT * FROM new_lines) GROUP BY 1),
come AS (SELECT order_id, count(*) AS n FROM (SELECT * FROM new_lines EXCEPT ALL SELECT * FROM order_details) GROUP BY 1),
lines AS (
    SELECT coalesce(g.order_id, c.order_id) AS order_id, coalesce(g.n, 0) AS lines_removed, coalesce(c.n, 0) AS lines_added
    FROM gone g FULL JOIN come c ON g.order_id = c.order_id
)
SELECT coalesce(h.order_id, l.order_id) AS order_id,
       CASE WHEN side <> 'both' THEN side WHEN len(changed) > 0 THEN 'changed' WHEN side = 'both' THEN 'same' END AS header,
       CASE WHEN side = 'both' THEN changed ELSE CAST([] AS VARCHAR[]) END AS changed_columns,
       coalesce(lines_removed, 0) AS lines_removed, coalesce(lines_added, 0) AS lines_added
FROM headers h FULL JOIN lines l ON h.order_id = l.order_id
WHERE side <> 'both' OR len(changed) > 0 OR l.order_id IS NOT NULL
