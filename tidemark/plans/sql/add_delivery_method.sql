SELECT w.*, o.delivery_method FROM dw_orders w LEFT JOIN shop_orders o USING (order_id)
