-- uses: customer_labels, subscription_periods
SELECT
  subscription_id,
  customer_id,
  country,
  acq_taxonomy,
  first_day AS subscription_start_date,
  last_day AS subscription_end_date,
  last_day - first_day + 1 AS lifespan_days,
  live_days AS active_days,
  lifespan_days - live_days AS gap_days,
  longest AS longest_gap_days,
  periods AS active_period_count,
  spells AS spell_count,
  (first_day, subscription_id) = min((first_day, subscription_id)) OVER (PARTITION BY customer_id)
    AS is_first_subscription,
  last_day >= $snapshot AS is_live_at_snapshot
FROM (
  SELECT
    p.subscription_id,
    min(p.customer_id) AS customer_id,
    min(p.active_period_start) AS first_day,
    max(p.active_period_end) AS last_day,
    sum(p.active_period_end - p.active_period_start + 1)::BIGINT AS live_days,
    max(ifnull(later.active_period_start - p.active_period_end - 1, 0)) AS longest,
    count(*) AS periods,
    sum(p.spell_count)::BIGINT AS spells
  FROM subscription_periods p
  LEFT JOIN subscription_periods later
    ON later.subscription_id = p.subscription_id AND later.period_index = p.period_index + 1
  GROUP BY ALL
)
LEFT JOIN customer_labels USING (customer_id)
