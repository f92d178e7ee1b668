WITH known AS (
  SELECT user_id, date_trunc('month', created)::date AS month FROM dw_orders WHERE user_id <> 0 AND created IS NOT NULL
), cohorts AS (SELECT user_id, min(month) AS cohort_month FROM known GROUP BY user_id)
SELECT cohort_month, date_diff('month', cohort_month, month)::int AS months_since, count(DISTINCT user_id) AS customers
FROM known JOIN cohorts USING (user_id) GROUP BY 1, 2
