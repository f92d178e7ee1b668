-- one row per key: the latest version, then the highest progress, then the greatest row
SELECT order_id, user_id, checkout_id, total_price, discountcode, delivery_price,
       order_progress_id, payment_method, created, updated
FROM dw_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated DESC NULLS LAST, order_progress_id DESC NULLS LAST,
             user_id DESC NULLS LAST, checkout_id DESC NULLS LAST, total_price DESC NULLS LAST,
             discountcode DESC NULLS LAST, delivery_price DESC NULLS LAST,
             payment_method DESC NULLS LAST, created DESC NULLS LAST) = 1
