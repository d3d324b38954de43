-- uses: subscription_owners
SELECT child_table, customer_id, count(*) AS row_count
FROM (
  SELECT 'activity' AS child_table, customer_id FROM activity
  UNION ALL
  SELECT 'acq_orders', customer_id FROM acq_orders
  UNION ALL
  SELECT 'dim_subscription', customer_id FROM subscription_owners
)
ANTI JOIN customers USING (customer_id)
GROUP BY ALL
