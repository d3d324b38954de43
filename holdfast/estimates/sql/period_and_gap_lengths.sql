-- The observations behind the percentiles.
-- uses: customer_periods, customer_labels
SELECT acq_taxonomy, measure, days
FROM (
  SELECT
    acq_taxonomy,
    subscription_period_end - subscription_period_start + 1 AS period_days,
    lead(subscription_period_start) OVER (PARTITION BY customer_id ORDER BY period_index)
      - subscription_period_end - 1 AS gap_days
  FROM customer_periods
  JOIN customer_labels USING (customer_id)
) UNPIVOT (days FOR measure IN (period_days, gap_days))
