-- uses: customer_labels, customer_periods
SELECT
  customer_id,
  country,
  acq_taxonomy,
  min(subscription_period_start) AS first_activation_date,
  min(date_trunc('month', subscription_period_start)::DATE) AS cohort_month,
  max(subscription_period_end) AS last_active_date,
  arg_min(subscription_period_end, period_index) AS first_period_end,
  count(period_index) > 0 AS is_ever_active
FROM customer_labels
LEFT JOIN customer_periods USING (customer_id)
GROUP BY ALL
