-- uses: customer_states
SELECT
  datediff('month', cohort_month, month) AS tenure,
  count(*) AS at_risk,
  count(*) FILTER (state = 'churned') AS churned,
  churned / at_risk AS churn_rate
FROM customer_states
JOIN dim_customer USING (customer_id)
WHERE state IN ('retained', 'churned')
GROUP BY tenure
