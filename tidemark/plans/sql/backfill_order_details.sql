-- the whole source key range of lines rebuilt in the line target
WITH bounds AS (SELECT min(order_detail_id) AS lo, max(order_detail_id) AS hi FROM order_details),
range_lines AS (
    SELECT l.* FROM order_details l, bounds b WHERE l.order_detail_id BETWEEN b.lo AND b.hi)
SELECT t.* FROM dw_order_details t, bounds b
WHERE t.order_detail_id IS NULL OR NOT (t.order_detail_id BETWEEN b.lo AND b.hi)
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
    FROM range_lines d
    JOIN shop_orders o ON o.order_id = d.order_id
    JOIN products p ON p.id = d.product_id
    JOIN product_options po ON po.product_id = d.product_id AND po.id = d.option_id
    JOIN product_collection pc ON pc.collection_id = p.collection_id AND pc.sku = po.sku
