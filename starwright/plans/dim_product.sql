-- Products with their category folded in, keyed in natural order.
WITH dim_product AS (
    SELECT row_number() OVER (ORDER BY p.product_id NULLS FIRST, p.product_name NULLS FIRST,
               p.unit_price NULLS FIRST, p.category_id NULLS FIRST, c.category_name NULLS FIRST,
               c.description NULLS FIRST) AS product_key,
           p.product_id, p.product_name, p.unit_price, p.category_id, c.category_name, c.description
    FROM products p JOIN categories c ON p.category_id = c.category_id
)
SELECT * FROM dim_product
