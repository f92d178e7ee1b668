-- lines of existing orders with their product's collection
SELECT d.order_detail_id, d.product_id, d.option_id, p.collection_id
FROM order_details d
JOIN shop_orders o ON o.order_id = d.order_id
JOIN products p ON p.id = d.product_id AND p.collection_id IS NOT NULL
