-- Each customer with a country at every tenure that they have reached.
-- uses: fct_customer_month
SELECT
  customer_id,
  country,
  acq_taxonomy,
  cohort_month,
  months_since_acquisition AS tenure,
  has_continuous_active_subscription AS is_survivor,
  has_active_subscription AS is_active
FROM fct_customer_month
WHERE country IS NOT NULL
