-- uses: dim_subscription
SELECT
  count(*) AS subscriptions,
  count(*) FILTER (gap_days > 0) AS lapsed,
  lapsed / nullif(subscriptions, 0) AS lapsed_share,
  sum(gap_days) / nullif(lapsed, 0) AS mean_gap_days,
  ifnull(max(longest_gap_days), 0) AS longest_gap_days,
  count(*) FILTER (gap_days = 0 AND active_period_count > 1) AS back_to_back_only
FROM dim_subscription
