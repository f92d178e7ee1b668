-- transaction code with '' for NULL; the discount code stays NULL
SELECT order_id, coalesce(VendorTxCode, '') AS checkout_id, discountcode FROM shop_orders
