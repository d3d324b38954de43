-- uses: active_users_daily
SELECT
  if(grouping(d.country) = 1, 'All', d.country) AS country,
  if(grouping(d.acq_taxonomy) = 1, 'All', d.acq_taxonomy) AS acq_taxonomy,
  day,
  sum(daily_active_customers)::BIGINT AS dau,
  sum(active_customers_32d)::BIGINT AS active_window,
  sum(d.live_subscriptions)::BIGINT AS live_subscriptions
FROM active_users_daily d
GROUP BY day, CUBE (d.country, d.acq_taxonomy)
HAVING (grouping(d.country) = 1 OR d.country NOT IN ('', 'All'))
  AND (grouping(d.acq_taxonomy) = 1 OR d.acq_taxonomy NOT IN ('', 'All'))
