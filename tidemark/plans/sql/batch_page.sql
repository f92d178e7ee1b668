-- the first 1000 source orders in key order
SELECT * FROM shop_orders ORDER BY order_id LIMIT 1000
