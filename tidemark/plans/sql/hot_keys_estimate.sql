-- products on at least 1% of all order lines, with their exact line counts
SELECT product_id, count(*) AS approx_lines
FROM order_details
WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_details)
