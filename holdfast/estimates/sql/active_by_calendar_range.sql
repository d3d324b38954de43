-- The exact counts that the monthly sketches estimate.
-- uses: stg_activity
SELECT
  grain,
  date_trunc(grain, month)::DATE AS range_start,
  count(DISTINCT customer_id) AS active_customers,
  count(DISTINCT subscription_id) AS active_subscriptions
FROM (
  SELECT *, unnest(['month', 'quarter', 'year']) AS grain
  FROM (
    SELECT *, unnest(generate_series(
      date_trunc('month', from_date), least(to_date, $snapshot), INTERVAL 1 MONTH
    )) AS month
    FROM stg_activity
    WHERE from_date <= $snapshot
  )
)
GROUP BY ALL
