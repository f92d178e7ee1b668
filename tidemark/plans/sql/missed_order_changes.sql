WITH mark AS (
  SELECT max(order_id) AS last_id, max(updated) AS last_updated FROM (
    SELECT order_id, updated FROM dw_orders UNION ALL SELECT order_id, updated_at FROM shop_orders)
), latest AS (
  SELECT * FROM shop_order_changes QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
)
SELECT order_id,
       CASE WHEN deleted THEN 'deleted' WHEN updated_at IS NULL THEN 'no_time' ELSE 'old_time' END AS reason,
       updated_at, committed_at
FROM latest, mark
WHERE CASE WHEN deleted THEN order_id IN (SELECT order_id FROM shop_orders)
      ELSE NOT coalesce(order_id > last_id OR updated_at > last_updated, false) END
