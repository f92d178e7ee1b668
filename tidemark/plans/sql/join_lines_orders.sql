-- lines whose order exists, with the order's total, discount, VAT rate and time
SELECT d.order_detail_id, d.order_id, d.product_id, d.option_id, d.price,
       o.total_price, o.discount, o.vat, o.added
FROM order_details d JOIN shop_orders o ON o.order_id = d.order_id
