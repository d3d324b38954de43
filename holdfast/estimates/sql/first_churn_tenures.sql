-- The observations to which survival curves are fitted.
-- uses: dim_customer
SELECT
  acq_taxonomy,
  datediff('month', cohort_month, least(first_period_end, DATE '2024-07-01')) AS tenure,
  first_period_end < DATE '2024-07-01' AS has_churned
FROM dim_customer
WHERE cohort_month < DATE '2024-07-01'
