-- orders-target rows whose key is not in the new-or-changed batch
WITH mark AS (SELECT max(order_id) AS last_id, max(updated) AS last_updated FROM dw_orders),
delta AS (
    SELECT s.order_id FROM shop_orders s, mark m
    WHERE m.last_id IS NULL OR s.order_id > m.last_id OR s.updated_at > m.last_updated)
SELECT t.* FROM dw_orders t WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.order_id = t.order_id)
