-- uses: customer_periods
SELECT
  ended.customer_id,
  ended.period_index,
  ended.subscription_period_end AS last_day,
  ended.period_index = 1 AS is_first_churn,
  later.subscription_period_start AS return_date,
  later.subscription_period_start - ended.subscription_period_end - 1 AS gap_days
FROM customer_periods ended
LEFT JOIN (FROM customer_periods WHERE subscription_period_start <= $snapshot) later
  ON later.customer_id = ended.customer_id AND later.period_index = ended.period_index + 1
WHERE ended.subscription_period_end < $snapshot
