-- uses: active_users_daily
SELECT
  day,
  sum(daily_active_customers)::BIGINT AS dau,
  sum(active_customers_32d)::BIGINT AS active_window,
  sum(live_subscriptions)::BIGINT AS live_subscriptions
FROM active_users_daily
GROUP BY ALL
