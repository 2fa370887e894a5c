-- order_details as stored, every row.
SELECT order_id, product_id, unit_price, quantity, discount FROM order_details
