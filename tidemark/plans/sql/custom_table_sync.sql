-- products loaded in full through a declared spec
SELECT id AS product_id, coalesce(collection_id, 0) AS collection_id FROM products
