-- lines above the line target's highest key (all lines when it has none)
WITH m AS (SELECT max(order_detail_id) AS last_id FROM dw_order_details)
SELECT d.* FROM order_details d, m WHERE m.last_id IS NULL OR d.order_detail_id > m.last_id
