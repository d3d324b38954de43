-- uses: customer_states
SELECT
  present.month,
  present.held AS subscription_count,
  count(*) AS customers,
  count(*) / sum(count(*)) OVER (PARTITION BY present.month) AS share,
  count(*) FILTER (NOT coming.is_active) AS churned_next,
  count(*) FILTER (NOT coming.is_active) / count(*) AS churn_rate
FROM customer_states present
JOIN customer_states coming
  ON coming.customer_id = present.customer_id AND coming.month = present.month + INTERVAL 1 MONTH
WHERE present.held > 0
GROUP BY present.month, present.held
