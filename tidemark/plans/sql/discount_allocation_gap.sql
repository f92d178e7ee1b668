-- per discounted order: its discount, the sum of its fact lines' shares, and the gap
WITH fact AS (
    SELECT o.order_id, o.discount, coalesce(d.price, 0) / o.total_price * o.discount AS share
    FROM order_details d
    JOIN shop_orders o ON o.order_id = d.order_id
    JOIN products p ON p.id = d.product_id
    JOIN product_options po ON po.product_id = d.product_id AND po.id = d.option_id
    JOIN product_collection pc ON pc.collection_id = p.collection_id AND pc.sku = po.sku
    WHERE o.discount > 0 AND o.total_price IS NOT NULL AND o.total_price <> 0)
SELECT order_id, any_value(discount) AS discount, sum(share) AS allocated,
       any_value(discount) - sum(share) AS gap
FROM fact GROUP BY order_id
