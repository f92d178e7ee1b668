-- lines that yield no fact row, with the first lookup that fails
SELECT d.order_detail_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = d.order_id) THEN 'no_order'
            WHEN p.id IS NULL THEN 'no_product'
            WHEN p.collection_id IS NULL THEN 'no_collection'
            WHEN po.product_id IS NULL THEN 'no_option'
            ELSE 'no_cost' END AS reason
FROM order_details d
LEFT JOIN products p ON p.id = d.product_id
LEFT JOIN product_options po ON po.product_id = d.product_id AND po.id = d.option_id
WHERE NOT EXISTS (
    SELECT 1 FROM shop_orders o
    JOIN products p2 ON p2.id = d.product_id
    JOIN product_options po2 ON po2.product_id = d.product_id AND po2.id = d.option_id
    JOIN product_collection pc ON pc.collection_id = p2.collection_id AND pc.sku = po2.sku
    WHERE o.order_id = d.order_id)
