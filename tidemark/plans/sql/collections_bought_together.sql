WITH held AS (
    SELECT DISTINCT order_id, collection_id AS id FROM dw_order_details
    WHERE order_id IS NOT NULL AND collection_id IS NOT NULL),
alone AS (SELECT id, count(*) AS n FROM held GROUP BY id)
SELECT a.id AS collection_a, b.id AS collection_b, count(*) AS orders, any_value(x.n) AS orders_a,
       any_value(y.n) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.id < b.id
JOIN alone x ON x.id = a.id JOIN alone y ON y.id = b.id GROUP BY 1, 2
