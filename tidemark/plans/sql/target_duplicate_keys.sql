-- keys stored more than once, with their number of distinct versions
WITH per_row AS (
    SELECT order_id, count(*) AS n FROM dw_orders WHERE order_id IS NOT NULL
    GROUP BY order_id, user_id, checkout_id, total_price, discountcode, delivery_price,
             order_progress_id, payment_method, created, updated)
SELECT order_id, sum(n) AS copies, count(*) AS versions
FROM per_row GROUP BY order_id HAVING sum(n) >= 2
