-- a sliced read returns every row exactly once
SELECT * FROM shop_orders
