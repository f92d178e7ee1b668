-- warehouse order keys absent from the source, with their row counts
SELECT t.order_id, count(*) AS target_rows
FROM dw_orders t
WHERE t.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_orders s WHERE s.order_id = t.order_id)
GROUP BY t.order_id
