-- uses: build_marts, check_results
WITH RECURSIVE lineage (parent, child) AS (
  VALUES
    ('customers', 'stg_customers'),
    ('acq_orders', 'stg_acq_orders'),
    ('activity', 'stg_activity'),
    ('stg_activity', 'customer_periods'),
    ('stg_activity', 'subscription_periods'),
    ('stg_customers', 'dim_customer'),
    ('stg_acq_orders', 'dim_customer'),
    ('customer_periods', 'dim_customer'),
    ('dim_customer', 'fct_customer_month'),
    ('fct_customer_month', 'cohort_retention'),
    ('subscription_periods', 'dim_subscription'),
    ('dim_customer', 'dim_subscription'),
    ('dim_subscription', 'active_users_daily')
),
nodes AS (
  SELECT
    unnest(['strict', 'lenient']) AS mode,
    *,
    (SELECT count(*) FROM check_results WHERE table_name = node AND failures > 0) AS failed_checks
  FROM (
    SELECT model AS node, layer, row_count FROM build_marts
    UNION ALL SELECT 'customers', 'source', count(*) FROM customers
    UNION ALL SELECT 'acq_orders', 'source', count(*) FROM acq_orders
    UNION ALL SELECT 'activity', 'source', count(*) FROM activity
  )
),
blocked AS (
  SELECT mode, node, 'failed' AS status
  FROM nodes
  WHERE failed_checks > 0 AND (mode = 'strict' OR layer NOT IN ('source', 'staging'))
  UNION
  SELECT mode, child, 'skipped' FROM blocked JOIN lineage ON parent = node
)
SELECT
  mode,
  node,
  coalesce(worst, if(failed_checks > 0, 'warned', 'passed')) AS status,
  if(worst = 'skipped', NULL, failed_checks) AS failed_checks,
  if(worst = 'skipped', NULL, row_count) AS row_count
FROM nodes
LEFT JOIN (SELECT mode, node, max(status) AS worst FROM blocked GROUP BY ALL) USING (mode, node)
