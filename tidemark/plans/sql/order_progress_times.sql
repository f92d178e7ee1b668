WITH states AS (
    SELECT order_id, NULL AS change_id, NULL::TIMESTAMP AS since, coalesce(order_progress_id, 0) AS step FROM shop_orders
    UNION ALL
    SELECT order_id, change_id, committed_at, CASE WHEN NOT deleted THEN coalesce(order_progress_id, 0) END
    FROM shop_order_changes),
begun AS (
    SELECT * FROM states
    WINDOW o AS (PARTITION BY order_id ORDER BY change_id NULLS FIRST)
    QUALIFY row_number() OVER o = 1 OR step IS DISTINCT FROM lag(step) OVER o),
stays AS (
    SELECT *, lead(step) OVER o AS to_step, lead(since) OVER o AS until
    FROM begun WINDOW o AS (PARTITION BY order_id ORDER BY change_id NULLS FIRST))
SELECT step AS from_step, to_step, count(*) AS moves,
       quantile_disc(date_diff('microsecond', since, until), 0.5) / 1e6 AS median_seconds
FROM stays WHERE step IS NOT NULL AND since IS NOT NULL AND until IS NOT NULL GROUP BY 1, 2
