WITH versions AS (SELECT DISTINCT * FROM dw_order_details WHERE order_detail_id IS NOT NULL),
lines AS (SELECT * FROM versions QUALIFY count(*) OVER (PARTITION BY order_detail_id) = 1)
SELECT collection_id, date_trunc('month', created)::date AS month, count(*) AS lines,
       sum(coalesce(price, 0)) AS sales, sum(coalesce(discount, 0)) AS discount,
       sum(coalesce(vat_value, 0)) AS vat, sum(coalesce(cost_price, 0)) AS cost
FROM lines GROUP BY 1, 2
