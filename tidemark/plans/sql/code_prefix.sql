-- first two characters of the transaction code
SELECT order_id, substring(VendorTxCode, 1, 2) AS prefix FROM shop_orders
