-- independent maxima of the orders target's key and change time
SELECT max(order_id) AS last_id, max(updated) AS last_updated FROM dw_orders
