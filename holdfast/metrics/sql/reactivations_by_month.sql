-- uses: monthly_metrics, customer_periods
SELECT
  month,
  reactivated,
  count(DISTINCT customer_id) AS restarted_customers,
  count(customer_id) AS restarted_periods
FROM monthly_metrics
LEFT JOIN (FROM customer_periods SEMI JOIN customers USING (customer_id) WHERE period_index > 1)
  ON date_trunc('month', subscription_period_start) = month
GROUP BY ALL
