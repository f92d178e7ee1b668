-- each matched line's share of the order discount; NULL on a zero total
SELECT d.order_detail_id,
       CASE WHEN coalesce(o.discount, 0) > 0 THEN
            CASE WHEN coalesce(o.total_price, 0) <> 0
                 THEN coalesce(d.price, 0) / coalesce(o.total_price, 0) * coalesce(o.discount, 0) END
            ELSE 0.0 END AS discount
FROM order_details d JOIN shop_orders o ON o.order_id = d.order_id
