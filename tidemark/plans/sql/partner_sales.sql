WITH latest_orders AS (
    SELECT * FROM dw_orders WHERE order_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY updated DESC NULLS LAST) = 1),
sold AS (
    SELECT * FROM (SELECT DISTINCT order_id, nullif(user_id, 0) AS user_id, user_id AS stored, total_price, created
                   FROM latest_orders)
    QUALIFY count(*) OVER (PARTITION BY order_id) = 1),
latest_users AS (
    SELECT * FROM dw_users WHERE user_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY user_id ORDER BY last_updated DESC NULLS LAST) = 1),
partners AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS versions
    FROM (SELECT DISTINCT user_id, partnership FROM latest_users))
SELECT partnership, date_trunc('month', created)::date AS month, count(*) AS orders,
       count(DISTINCT user_id) AS customers, sum(coalesce(total_price, 0)) AS sales
FROM sold LEFT JOIN partners USING (user_id) WHERE coalesce(versions, 1) = 1 GROUP BY 1, 2
