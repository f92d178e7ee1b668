-- the orders target with its times rendered as text
SELECT order_id, user_id, checkout_id, total_price, discountcode, delivery_price, order_progress_id,
       payment_method,
       coalesce(strftime(created, '%Y-%m-%d %H:%M:%S'), '') AS created,
       coalesce(strftime(updated, '%Y-%m-%d %H:%M:%S'), '') AS updated
FROM dw_orders
