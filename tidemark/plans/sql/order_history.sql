WITH states AS (
  SELECT *, NULL::bigint AS change_id, false AS deleted, NULL::timestamp AS committed_at FROM shop_orders
  UNION ALL BY NAME SELECT * FROM shop_order_changes
), spans AS (
  SELECT *, lead(committed_at) OVER (PARTITION BY order_id ORDER BY change_id NULLS FIRST) AS valid_to FROM states
)
SELECT order_id, change_id, coalesce(user_id, 0) AS user_id, coalesce(VendorTxCode, '') AS checkout_id,
       coalesce(total_price, 0.0) AS total_price, discountcode,
       coalesce(delivery_price, 0.0) AS delivery_price, coalesce(order_progress_id, 0) AS order_progress_id,
       CASE left(VendorTxCode, 2) WHEN 'AM' THEN 'Amazon' WHEN 'PP' THEN 'PayPal' WHEN 'OO' THEN 'Ogone'
         WHEN 'AY' THEN 'Adyen' ELSE 'Other' END AS payment_method,
       added AS created, updated_at AS updated,
       committed_at AS valid_from, valid_to
FROM spans WHERE NOT deleted
