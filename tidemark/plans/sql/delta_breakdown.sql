-- per mutable table: delta rows that are new by key and existing rows changed after the mark
WITH mu AS (SELECT max(user_id) AS id, max(last_updated) AS ts FROM dw_users),
     mo AS (SELECT max(order_id) AS id, max(updated) AS ts FROM dw_orders),
     mc AS (SELECT max(collection_id) AS id, max(updated) AS ts FROM dw_collections)
SELECT 'users' AS table_name,
       count(*) FILTER (WHERE mu.id IS NULL OR s.user_id > mu.id) AS new_rows,
       count(*) FILTER (WHERE s.user_id <= mu.id AND s.last_updated > mu.ts) AS changed_rows
FROM shop_users s, mu
UNION ALL
SELECT 'orders',
       count(*) FILTER (WHERE mo.id IS NULL OR s.order_id > mo.id),
       count(*) FILTER (WHERE s.order_id <= mo.id AND s.updated_at > mo.ts)
FROM shop_orders s, mo
UNION ALL
SELECT 'collections',
       count(*) FILTER (WHERE mc.id IS NULL OR s.id > mc.id),
       count(*) FILTER (WHERE s.id <= mc.id AND s.updated_at > mc.ts)
FROM collections s, mc
