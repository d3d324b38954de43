-- uses: customer_periods, next_customer_periods
SELECT
  customer_id,
  period_index,
  fresh.subscription_period_start,
  fresh.subscription_period_end,
  CASE
    WHEN stored.period_index IS NULL THEN 'insert'
    WHEN fresh.period_index IS NULL THEN 'delete'
    WHEN fresh IS DISTINCT FROM stored THEN 'update'
    ELSE 'unchanged'
  END AS action
FROM next_customer_periods AS fresh
FULL JOIN customer_periods AS stored USING (customer_id, period_index)
