-- Customer ids stored more than once, and NULL ids.
SELECT customer_id, CAST(count(*) AS BIGINT) AS occurrences FROM customers
GROUP BY 1 HAVING count(*) > 1 OR customer_id IS NULL
