-- orders target after appending the transformed delta with no key check
WITH mark AS (SELECT max(order_id) AS last_id, max(updated) AS last_updated FROM dw_orders),
delta AS (
    SELECT s.* FROM shop_orders s, mark m
    WHERE m.last_id IS NULL OR s.order_id > m.last_id OR s.updated_at > m.last_updated)
SELECT * FROM dw_orders
UNION ALL
SELECT order_id, coalesce(user_id, 0) AS user_id, coalesce(VendorTxCode, '') AS checkout_id,
           coalesce(total_price, 0) AS total_price, discountcode,
           coalesce(delivery_price, 0) AS delivery_price,
           coalesce(order_progress_id, 0) AS order_progress_id,
           CASE substring(VendorTxCode, 1, 2) WHEN 'AM' THEN 'Amazon' WHEN 'PP' THEN 'PayPal'
                WHEN 'OO' THEN 'Ogone' WHEN 'AY' THEN 'Adyen' ELSE 'Other' END AS payment_method,
           added AS created, updated_at AS updated
FROM delta
