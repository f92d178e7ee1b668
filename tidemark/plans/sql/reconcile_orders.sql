-- orders whose warehouse rows are missing, extra or stale against the transformed source
WITH src AS (
    SELECT order_id, coalesce(user_id, 0) AS user_id, coalesce(VendorTxCode, '') AS checkout_id,
           coalesce(total_price, 0) AS total_price, discountcode,
           coalesce(delivery_price, 0) AS delivery_price,
           coalesce(order_progress_id, 0) AS order_progress_id,
           CASE substring(VendorTxCode, 1, 2) WHEN 'AM' THEN 'Amazon' WHEN 'PP' THEN 'PayPal'
                WHEN 'OO' THEN 'Ogone' WHEN 'AY' THEN 'Adyen' ELSE 'Other' END AS payment_method,
           added AS created, updated_at AS updated
    FROM shop_orders),
tgt AS (SELECT * FROM dw_orders WHERE order_id IS NOT NULL),
counts AS (SELECT order_id, count(*) AS target_rows FROM tgt GROUP BY order_id),
stale AS (
    SELECT DISTINCT t.order_id FROM tgt t JOIN src s ON s.order_id = t.order_id
    WHERE t.user_id IS DISTINCT FROM s.user_id OR t.checkout_id IS DISTINCT FROM s.checkout_id
       OR t.total_price IS DISTINCT FROM s.total_price OR t.discountcode IS DISTINCT FROM s.discountcode
       OR t.delivery_price IS DISTINCT FROM s.delivery_price
       OR t.order_progress_id IS DISTINCT FROM s.order_progress_id
       OR t.payment_method IS DISTINCT FROM s.payment_method
       OR t.created IS DISTINCT FROM s.created OR t.updated IS DISTINCT FROM s.updated)
SELECT s.order_id, 'missing' AS status, 0 AS target_rows FROM src s
WHERE NOT EXISTS (SELECT 1 FROM tgt t WHERE t.order_id = s.order_id)
UNION ALL
SELECT c.order_id, 'extra', c.target_rows FROM counts c
WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.order_id = c.order_id)
UNION ALL
SELECT c.order_id, 'stale', c.target_rows FROM counts c JOIN stale st ON st.order_id = c.order_id
