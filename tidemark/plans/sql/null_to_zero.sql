-- numeric order columns with 0 for NULL
SELECT order_id, coalesce(user_id, 0) AS user_id, coalesce(total_price, 0) AS total_price,
       coalesce(delivery_price, 0) AS delivery_price, coalesce(order_progress_id, 0) AS order_progress_id
FROM shop_orders
