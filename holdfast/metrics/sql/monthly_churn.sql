-- uses: customer_states
SELECT
  month,
  count(*) AS active_prev,
  count(*) FILTER (is_active) AS retained,
  1 - retained / active_prev AS churn_rate,
  retained / active_prev AS retention_rate
FROM customer_states
WHERE state IN ('retained', 'churned') AND month <> DATE '2019-02-01'
GROUP BY month
