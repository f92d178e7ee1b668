-- lines resolved to their SKU by product and option number
SELECT d.order_detail_id, p.collection_id, po.sku
FROM order_details d
JOIN shop_orders o ON o.order_id = d.order_id
JOIN products p ON p.id = d.product_id AND p.collection_id IS NOT NULL
JOIN product_options po ON po.product_id = d.product_id AND po.id = d.option_id
