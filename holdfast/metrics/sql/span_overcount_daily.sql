-- uses: report_days, dim_subscription, stg_activity
SELECT *, span_subscriptions - live_subscriptions AS lapsed_subscriptions
FROM (
  SELECT
    day,
    (
      SELECT count(*) FROM dim_subscription
      WHERE day BETWEEN subscription_start_date AND subscription_end_date
    ) AS span_subscriptions,
    (
      SELECT count(DISTINCT subscription_id) FROM stg_activity
      WHERE day BETWEEN from_date AND to_date
    ) AS live_subscriptions
  FROM report_days
)
