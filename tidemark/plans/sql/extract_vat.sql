-- tax contained in each matched line's price
SELECT d.order_detail_id,
       CASE WHEN coalesce(o.vat, 0) > 0
            THEN coalesce(d.price, 0) / (100 + coalesce(o.vat, 0)) * coalesce(o.vat, 0)
            ELSE 0.0 END AS vat_value
FROM order_details d JOIN shop_orders o ON o.order_id = d.order_id
