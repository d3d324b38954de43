-- Each registered customer's lifecycle state in every complete month since their first.
-- uses: fct_customer_month
SELECT
  customer_id,
  country,
  acq_taxonomy,
  calendar_month AS month,
  has_active_subscription AS is_active,
  has_continuous_active_subscription AS is_survivor,
  active_subscription_count AS held,
  CASE
    WHEN is_new_customer THEN 'new'
    WHEN has_reactivated_subscription_this_month THEN 'reactivated'
    WHEN has_active_subscription THEN 'retained'
    WHEN has_churned_this_month THEN 'churned'
    ELSE 'dormant'
  END AS state
FROM fct_customer_month
WHERE calendar_month + INTERVAL 1 MONTH <= $snapshot
