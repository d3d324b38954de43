-- uses: stg_customers, stg_acq_orders, stg_activity, customer_periods, subscription_periods
-- uses: dim_customer, dim_subscription, fct_customer_month, cohort_retention, active_users_daily
SELECT *
FROM (VALUES
  ('stg_customers', 'staging', 'view', (SELECT count(*) FROM stg_customers)),
  ('stg_acq_orders', 'staging', 'view', (SELECT count(*) FROM stg_acq_orders)),
  ('stg_activity', 'staging', 'view', (SELECT count(*) FROM stg_activity)),
  ('customer_periods', 'intermediate', 'view', (SELECT count(*) FROM customer_periods)),
  ('subscription_periods', 'intermediate', 'view', (SELECT count(*) FROM subscription_periods)),
  ('dim_customer', 'marts', 'table', (SELECT count(*) FROM dim_customer)),
  ('dim_subscription', 'marts', 'table', (SELECT count(*) FROM dim_subscription)),
  ('fct_customer_month', 'marts', 'table', (SELECT count(*) FROM fct_customer_month)),
  ('cohort_retention', 'marts', 'table', (SELECT count(*) FROM cohort_retention)),
  ('active_users_daily', 'marts', 'table', (SELECT count(*) FROM active_users_daily))
) AS models(model, layer, stored_as, row_count)
