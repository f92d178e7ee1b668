SELECT 'users' AS table_name,
       count(DISTINCT user_id) FILTER (gone) AS removed_keys,
       count(*) FILTER (gone) AS removed_rows, count(*) FILTER (NOT gone) AS target_rows
FROM (SELECT t.user_id, t.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_users s WHERE s.user_id = t.user_id) AS gone
      FROM dw_users t)
UNION ALL
SELECT 'orders' AS table_name,
       count(DISTINCT order_id) FILTER (gone) AS removed_keys,
       count(*) FILTER (gone) AS removed_rows, count(*) FILTER (NOT gone) AS target_rows
FROM (SELECT t.order_id, t.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders s WHERE s.order_id = t.order_id) AS gone
      FROM dw_orders t)
UNION ALL
SELECT 'order_details' AS table_name,
       count(DISTINCT order_detail_id) FILTER (gone) AS removed_keys,
       count(*) FILTER (gone) AS removed_rows, count(*) FILTER (NOT gone) AS target_rows
FROM (SELECT t.order_detail_id, t.order_detail_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_details s WHERE s.order_detail_id = t.order_detail_id) AS gone
      FROM dw_order_details t)
UNION ALL
SELECT 'collections' AS table_name,
       count(DISTINCT collection_id) FILTER (gone) AS removed_keys,
       count(*) FILTER (gone) AS removed_rows, count(*) FILTER (NOT gone) AS target_rows
FROM (SELECT t.collection_id, t.collection_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM collections s WHERE s.id = t.collection_id) AS gone
      FROM dw_collections t)
