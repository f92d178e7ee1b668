-- staging and reading back changes nothing
SELECT * FROM shop_orders
