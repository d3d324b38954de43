-- uses: fct_customer_month
SELECT
  cohort_month,
  country,
  acq_taxonomy,
  months_since_acquisition AS tenure,
  count(*) AS cohort_size,
  count(*) FILTER (has_continuous_active_subscription) AS retained_never_churned,
  count(*) FILTER (has_active_subscription) AS retained_total,
  retained_never_churned / cohort_size AS never_churned_retention,
  retained_total / cohort_size AS total_retention
FROM fct_customer_month
WHERE country IS NOT NULL
GROUP BY 1, 2, 3, 4
