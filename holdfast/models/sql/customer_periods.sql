-- uses: periods_by_tolerance
SELECT
  id AS customer_id,
  period_index,
  first_day AS subscription_period_start,
  last_day AS subscription_period_end,
  period_index = 1 AS is_first_subscription_period
FROM periods_by_tolerance
WHERE grain = 'customer' AND tolerance = 0
