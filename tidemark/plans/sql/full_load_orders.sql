-- every source order transformed into a new orders target
SELECT order_id, coalesce(user_id, 0) AS user_id, coalesce(VendorTxCode, '') AS checkout_id,
           coalesce(total_price, 0) AS total_price, discountcode,
           coalesce(delivery_price, 0) AS delivery_price,
           coalesce(order_progress_id, 0) AS order_progress_id,
           CASE substring(VendorTxCode, 1, 2) WHEN 'AM' THEN 'Amazon' WHEN 'PP' THEN 'PayPal'
                WHEN 'OO' THEN 'Ogone' WHEN 'AY' THEN 'Adyen' ELSE 'Other' END AS payment_method,
           added AS created, updated_at AS updated
FROM shop_orders
