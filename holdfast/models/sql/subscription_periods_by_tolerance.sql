-- uses: stg_activity, periods_by_tolerance
SELECT
  tolerance,
  subscription_id,
  min(customer_id) AS customer_id,
  period_index,
  first_day AS active_period_start,
  last_day AS active_period_end,
  count(DISTINCT (customer_id, from_date, to_date)) AS spell_count,
  period_index = 1 AS is_first_active_period
FROM periods_by_tolerance
JOIN stg_activity ON subscription_id = id AND from_date BETWEEN first_day AND last_day
WHERE grain = 'subscription'
GROUP BY ALL
