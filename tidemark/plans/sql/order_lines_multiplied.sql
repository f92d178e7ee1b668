-- lines the fact repeats, with their number of fact rows
SELECT d.order_detail_id, count(*) AS copies
FROM order_details d
JOIN shop_orders o ON o.order_id = d.order_id
JOIN products p ON p.id = d.product_id
JOIN product_options po ON po.product_id = d.product_id AND po.id = d.option_id
JOIN product_collection pc ON pc.collection_id = p.collection_id AND pc.sku = po.sku
GROUP BY d.order_detail_id
HAVING count(*) >= 2
