-- the line fact and the enriched lines that it lacks up to its highest key
WITH lost AS (
    SELECT * FROM order_details
    WHERE order_detail_id <= (SELECT max(order_detail_id) FROM dw_order_details)
      AND order_detail_id NOT IN (SELECT order_detail_id FROM dw_order_details WHERE order_detail_id IS NOT NULL))
SELECT * FROM dw_order_details
UNION ALL
SELECT d.order_detail_id, o.order_id, po.sku, p.collection_id, coalesce(pc.cost_price, 0), coalesce(d.price, 0),
       CASE WHEN coalesce(o.discount, 0) > 0
            THEN CASE WHEN coalesce(o.total_price, 0) <> 0 THEN coalesce(d.price, 0) / o.total_price * o.discount END
            ELSE 0 END,
       CASE WHEN coalesce(o.vat, 0) > 0 THEN coalesce(d.price, 0) / (100 + o.vat) * o.vat ELSE 0 END,
       o.added, NULL
FROM lost d JOIN shop_orders o USING (order_id) JOIN products p ON p.id = d.product_id
JOIN product_options po ON po.product_id = d.product_id AND po.id = d.option_id
JOIN product_collection pc ON pc.collection_id = p.collection_id AND pc.sku = po.sku
