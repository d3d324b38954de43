-- uses: stg_activity
SELECT
  customer_id,
  max(held) AS peak_subscriptions,
  arg_min(day, (-held, day)) AS peak_date,
  count(*) AS active_days,
  count(*) FILTER (held > 1) AS multi_days
FROM (
  SELECT customer_id, day::DATE AS day, count(DISTINCT subscription_id) AS held
  FROM (
    SELECT *, unnest(generate_series(from_date, least(to_date, $snapshot), INTERVAL 1 DAY)) AS day
    FROM stg_activity
  )
  GROUP BY ALL
)
GROUP BY ALL
