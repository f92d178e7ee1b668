-- source orders new by key or changed after the target's latest change
WITH m AS (SELECT max(order_id) AS last_id, max(updated) AS last_updated FROM dw_orders)
SELECT s.* FROM shop_orders s, m
WHERE m.last_id IS NULL OR s.order_id > m.last_id OR s.updated_at > m.last_updated
