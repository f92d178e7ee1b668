-- lines with every matching cost row; NULL cost gives 0
SELECT d.order_detail_id, p.collection_id, po.sku, coalesce(pc.cost_price, 0) AS cost_price
FROM order_details d
JOIN shop_orders o ON o.order_id = d.order_id
JOIN products p ON p.id = d.product_id AND p.collection_id IS NOT NULL
JOIN product_options po ON po.product_id = d.product_id AND po.id = d.option_id
JOIN product_collection pc ON pc.collection_id = p.collection_id AND pc.sku = po.sku
