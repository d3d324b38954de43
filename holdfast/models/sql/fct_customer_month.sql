-- uses: dim_customer, spell_months
WITH held AS (SELECT customer_id, month, count(*) AS n FROM spell_months GROUP BY ALL)
SELECT
  c.customer_id,
  c.month AS calendar_month,
  cohort_month,
  datediff('month', cohort_month, c.month) AS months_since_acquisition,
  present.n IS NOT NULL AS has_active_subscription,
  c.month <= first_period_end AS has_continuous_active_subscription,
  ifnull(present.n, 0) AS active_subscription_count,
  country,
  acq_taxonomy,
  c.month = cohort_month AS is_new_customer,
  present.n IS NOT NULL AND past.n IS NULL AND c.month > cohort_month
    AS has_reactivated_subscription_this_month,
  present.n IS NULL AND past.n IS NOT NULL AS has_churned_this_month
FROM (
  SELECT *, unnest(generate_series(cohort_month, $snapshot, INTERVAL 1 MONTH))::DATE AS month
  FROM dim_customer
) c
LEFT JOIN held present ON present.customer_id = c.customer_id AND present.month = c.month
LEFT JOIN held past ON past.customer_id = c.customer_id AND past.month = c.month - INTERVAL 1 MONTH
