SELECT 'users' AS table_name, count(*) AS target_rows, max(user_id) AS last_id, max(last_updated) AS last_updated FROM dw_users
UNION ALL
SELECT 'orders' AS table_name, count(*) AS target_rows, max(order_id) AS last_id, max(updated) AS last_updated FROM dw_orders
UNION ALL
SELECT 'order_details' AS table_name, count(*) AS target_rows, max(order_detail_id) AS last_id, max(updated) AS last_updated FROM dw_order_details
UNION ALL
SELECT 'collections' AS table_name, count(*) AS target_rows, max(collection_id) AS last_id, max(updated) AS last_updated FROM dw_collections
