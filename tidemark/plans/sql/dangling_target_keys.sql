WITH used AS (
    SELECT 'orders' AS table_name, 'user_id' AS column_name, user_id AS missing_id,
           user_id IN (SELECT user_id FROM shop_users) AS in_source
    FROM dw_orders WHERE NOT EXISTS (FROM dw_users u WHERE u.user_id = dw_orders.user_id)
    UNION ALL
    SELECT 'order_details', 'order_id', order_id, order_id IN (SELECT order_id FROM shop_orders)
    FROM dw_order_details WHERE NOT EXISTS (FROM dw_orders o WHERE o.order_id = dw_order_details.order_id)
    UNION ALL
    SELECT 'order_details', 'collection_id', collection_id, collection_id IN (SELECT id FROM collections)
    FROM dw_order_details
    WHERE NOT EXISTS (FROM dw_collections c WHERE c.collection_id = dw_order_details.collection_id))
SELECT table_name, column_name, missing_id, count(*) AS target_rows, in_source
FROM used WHERE missing_id <> 0 GROUP BY ALL
