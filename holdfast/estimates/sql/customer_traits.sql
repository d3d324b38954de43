-- The points that are clustered into segments.
-- uses: customer_periods
SELECT
  customer_id,
  sum(least(subscription_period_end, $snapshot) - subscription_period_start + 1)::BIGINT
    AS active_days,
  count(*) AS period_count,
  greatest($snapshot - max(subscription_period_end), 0) AS idle_days
FROM customer_periods
SEMI JOIN customers USING (customer_id)
WHERE subscription_period_start <= $snapshot
GROUP BY ALL
