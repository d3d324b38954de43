-- uses: customer_periods
SELECT
  cohort_month,
  tenure,
  count(*) AS cohort_size,
  count(*) FILTER (last_day >= cohort_month + to_months(tenure)) AS retained_never_churned,
  retained_never_churned / cohort_size AS never_churned_retention
FROM (
  SELECT
    date_trunc('month', subscription_period_start)::DATE AS cohort_month,
    subscription_period_end AS last_day,
    unnest(range(61)) AS tenure
  FROM customer_periods
  WHERE period_index = 1
)
GROUP BY cohort_month, tenure
