-- fact lines whose order has a positive discount but a zero or NULL total
SELECT DISTINCT d.order_detail_id, d.order_id, d.price, o.discount
FROM order_details d
JOIN shop_orders o ON o.order_id = d.order_id
JOIN products p ON p.id = d.product_id
JOIN product_options po ON po.product_id = d.product_id AND po.id = d.option_id
JOIN product_collection pc ON pc.collection_id = p.collection_id AND pc.sku = po.sku
WHERE o.discount > 0 AND (o.total_price IS NULL OR o.total_price = 0)
