-- Four successive orders of a customer within a category: two with one product only, two with another.
WITH orders AS (
    SELECT DISTINCT order_id, customer_id, order_date FROM order_headers WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
held AS (
    SELECT o.customer_id, p.category_id, o.order_date, o.order_id,
           CASE WHEN count(DISTINCT l.product_id) = 1 THEN min(l.product_id) END AS only_product
    FROM order_details l JOIN products p ON l.product_id = p.product_id JOIN orders o ON l.order_id = o.order_id
    WHERE p.category_id IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT customer_id, only_product AS a, lead(only_product, 1) OVER w AS b, lead(only_product, 2) OVER w AS c, lead(only_product, 3) OVER w AS d
    FROM held WINDOW w AS (PARTITION BY customer_id, category_id ORDER BY order_date, order_id)
)
SELECT a AS from_product_id, c AS to_product_id, count(*) AS switches, count(DISTINCT customer_id) AS customers
FROM runs WHERE a = b AND c = d AND a <> c
GROUP BY ALL
