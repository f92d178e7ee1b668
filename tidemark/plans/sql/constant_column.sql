-- an order line's update time is always NULL
SELECT order_detail_id, CAST(NULL AS TIMESTAMP) AS updated FROM order_details
