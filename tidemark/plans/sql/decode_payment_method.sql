-- payment provider from the two-character prefix, case-sensitive
SELECT order_id,
       CASE substring(VendorTxCode, 1, 2) WHEN 'AM' THEN 'Amazon' WHEN 'PP' THEN 'PayPal'
            WHEN 'OO' THEN 'Ogone' WHEN 'AY' THEN 'Adyen' ELSE 'Other' END AS payment_method
FROM shop_orders
