-- the mark aggregate evaluated as a query
SELECT max(order_id) AS last_id, max(updated) AS last_updated FROM dw_orders
