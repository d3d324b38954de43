-- uses: stg_customers, stg_acq_orders, stg_activity, customer_periods, subscription_periods
-- uses: dim_customer, dim_subscription, fct_customer_month, cohort_retention, active_users_daily
WITH nulls AS (
  SELECT 'customers' AS table_name, count(*) - count(COLUMNS(*)) AS "\0" FROM customers
  UNION ALL BY NAME
  SELECT 'acq_orders' AS table_name, count(*) - count(customer_id) AS customer_id FROM acq_orders
  UNION ALL BY NAME
  SELECT 'activity' AS table_name, count(*) - count(COLUMNS(*)) AS "\0" FROM activity
  UNION ALL BY NAME
  SELECT 'stg_customers' AS table_name, count(*) - count(COLUMNS(*)) AS "\0" FROM stg_customers
  UNION ALL BY NAME
  SELECT 'stg_acq_orders' AS table_name, count(*) - count(COLUMNS(*)) AS "\0" FROM stg_acq_orders
  UNION ALL BY NAME
  SELECT 'stg_activity' AS table_name, count(*) - count(COLUMNS(*)) AS "\0" FROM stg_activity
  UNION ALL BY NAME
  SELECT 'customer_periods' AS table_name, count(*) - count(COLUMNS(*)) AS "\0"
  FROM (SELECT * EXCLUDE (is_first_subscription_period) FROM customer_periods)
  UNION ALL BY NAME
  SELECT 'subscription_periods' AS table_name, count(*) - count(COLUMNS(*)) AS "\0"
  FROM (SELECT * EXCLUDE (spell_count, is_first_active_period) FROM subscription_periods)
  UNION ALL BY NAME
  SELECT 'dim_customer' AS table_name, count(*) - count(COLUMNS(*)) AS "\0"
  FROM (SELECT customer_id, country, acq_taxonomy, is_ever_active FROM dim_customer)
  UNION ALL BY NAME
  SELECT 'dim_subscription' AS table_name, count(*) - count(COLUMNS(*)) AS "\0"
  FROM (SELECT COLUMNS('^subscription_'), customer_id, country, acq_taxonomy FROM dim_subscription)
  UNION ALL BY NAME
  SELECT 'fct_customer_month' AS table_name, count(*) - count(COLUMNS(*)) AS "\0"
  FROM (
    SELECT customer_id, calendar_month, months_since_acquisition, COLUMNS('active_subscription$')
    FROM fct_customer_month
  )
  UNION ALL BY NAME
  SELECT 'active_users_daily' AS table_name, count(*) - count(day) AS day FROM active_users_daily
),
keys (table_name, key) AS (
  SELECT 'customers', to_json(customer_id) FROM customers
  UNION ALL SELECT 'acq_orders', to_json(customer_id) FROM acq_orders
  UNION ALL SELECT 'stg_customers', to_json(customer_id) FROM stg_customers
  UNION ALL SELECT 'stg_acq_orders', to_json(customer_id) FROM stg_acq_orders
  UNION ALL SELECT 'customer_periods', json_array(customer_id, period_index) FROM customer_periods
  UNION ALL SELECT 'subscription_periods', json_array(subscription_id, period_index)
    FROM subscription_periods
  UNION ALL SELECT 'dim_customer', to_json(customer_id) FROM dim_customer
  UNION ALL SELECT 'dim_subscription', to_json(subscription_id) FROM dim_subscription
  UNION ALL SELECT 'fct_customer_month', json_array(customer_id, calendar_month)
    FROM fct_customer_month
  UNION ALL SELECT 'cohort_retention', json_array(cohort_month, country, acq_taxonomy, tenure)
    FROM cohort_retention
  UNION ALL SELECT 'active_users_daily', json_array(day, country, acq_taxonomy)
    FROM active_users_daily
),
periods (table_name, id, period_index, first_day, last_day) AS (
  SELECT 'customer_periods', * EXCLUDE (is_first_subscription_period) FROM customer_periods
  UNION ALL
  SELECT 'subscription_periods', * EXCLUDE (customer_id, spell_count, is_first_active_period)
  FROM subscription_periods
)
SELECT table_name, 'not_null' AS check_name, column_name, failures
FROM nulls UNPIVOT (failures FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
UNION ALL
SELECT name, 'unique', '', (
  SELECT count(*) FROM (SELECT 1 FROM keys WHERE table_name = name GROUP BY key HAVING count(*) > 1)
)
FROM (
  SELECT table_name AS name FROM nulls WHERE table_name NOT IN ('activity', 'stg_activity')
  UNION ALL SELECT 'cohort_retention'
)
UNION ALL
SELECT name, 'no_overlap', '', (
  SELECT count(*) FROM periods a JOIN periods b USING (table_name, id)
  WHERE table_name = name
    AND a.period_index < b.period_index
    AND greatest(a.first_day, b.first_day) <= least(a.last_day, b.last_day)
)
FROM unnest(['customer_periods', 'subscription_periods']) AS models(name)
UNION ALL
SELECT 'fct_customer_month', 'accepted_range', 'months_since_acquisition', count(*)
FROM fct_customer_month WHERE months_since_acquisition < 0
UNION ALL
SELECT 'cohort_retention', 'accepted_range', 'never_churned_retention', count(*)
FROM cohort_retention WHERE never_churned_retention NOT BETWEEN 0 AND 1
UNION ALL
SELECT 'cohort_retention', 'accepted_range', 'total_retention', count(*)
FROM cohort_retention WHERE total_retention NOT BETWEEN 0 AND 1
UNION ALL
SELECT 'cohort_retention', 'total_ge_survival', '', count(*)
FROM cohort_retention WHERE total_retention < never_churned_retention
UNION ALL
SELECT 'dim_subscription', 'relationships', 'customer_id', count(*)
FROM dim_subscription ANTI JOIN dim_customer USING (customer_id)
