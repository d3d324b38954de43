-- uses: dim_subscription
SELECT
  (10 * s.active_days) // s.lifespan_days AS band,
  count(*) AS subscriptions,
  sum(s.active_days)::BIGINT AS active_days,
  sum(s.lifespan_days)::BIGINT AS lifespan_days,
  avg(s.active_days / s.lifespan_days) AS mean_live_share
FROM dim_subscription s
GROUP BY band
