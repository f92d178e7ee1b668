-- The last change of an order decides; orders without changes stay.
WITH states AS (
  SELECT *, 0 AS change_id, false AS deleted FROM shop_orders
  UNION ALL BY NAME SELECT * EXCLUDE (committed_at) FROM shop_order_changes
), latest AS (
  SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
)
SELECT order_id, coalesce(user_id, 0) AS user_id, coalesce(VendorTxCode, '') AS checkout_id,
       coalesce(total_price, 0.0) AS total_price, discountcode,
       coalesce(delivery_price, 0.0) AS delivery_price, coalesce(order_progress_id, 0) AS order_progress_id,
       CASE left(VendorTxCode, 2) WHEN 'AM' THEN 'Amazon' WHEN 'PP' THEN 'PayPal' WHEN 'OO' THEN 'Ogone'
         WHEN 'AY' THEN 'Adyen' ELSE 'Other' END AS payment_method,
       added AS created, updated_at AS updated
FROM latest WHERE NOT deleted
