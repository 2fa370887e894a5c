-- Products whose category is NULL or unknown.
SELECT p.product_id, p.product_name, p.category_id,
       CASE WHEN p.category_id IS NULL THEN 'null_category' ELSE 'unknown_category' END AS reason
FROM products p
WHERE NOT EXISTS (SELECT 1 FROM categories c WHERE c.category_id = p.category_id)
