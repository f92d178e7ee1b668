-- lines of orders changed after the orders mark, rebuilt in the line target
WITH mark AS (SELECT max(updated) AS last_updated FROM dw_orders),
changed AS (SELECT s.order_id FROM shop_orders s, mark m WHERE s.updated_at > m.last_updated),
changed_lines AS (
    SELECT l.* FROM order_details l WHERE l.order_id IN (SELECT order_id FROM changed))
SELECT t.* FROM dw_order_details t
WHERE NOT EXISTS (SELECT 1 FROM changed c WHERE c.order_id = t.order_id)
UNION ALL
SELECT d.order_detail_id, o.order_id, po.sku, p.collection_id,
           coalesce(pc.cost_price, 0) AS cost_price, coalesce(d.price, 0) AS price,
           CASE WHEN coalesce(o.discount, 0) > 0 THEN
                CASE WHEN coalesce(o.total_price, 0) <> 0
                     THEN coalesce(d.price, 0) / coalesce(o.total_price, 0) * coalesce(o.discount, 0) END
                ELSE 0.0 END AS discount,
           CASE WHEN coalesce(o.vat, 0) > 0
                THEN coalesce(d.price, 0) / (100 + coalesce(o.vat, 0)) * coalesce(o.vat, 0)
                ELSE 0.0 END AS vat_value,
           o.added AS created, CAST(NULL AS TIMESTAMP) AS updated
    FROM changed_lines d
    JOIN shop_orders o ON o.order_id = d.order_id
    JOIN products p ON p.id = d.product_id
    JOIN product_options po ON po.product_id = d.product_id AND po.id = d.option_id
    JOIN product_collection pc ON pc.collection_id = p.collection_id AND pc.sku = po.sku
