-- uses: stg_activity, customer_labels, subscription_owners, report_days
WITH sightings AS (
  SELECT day, customer_id, to_date >= day AS is_live, NULL AS subscription_id
  FROM stg_activity
  JOIN report_days ON day BETWEEN from_date AND to_date + 31
  UNION ALL
  SELECT day, owner.customer_id, NULL, subscription_id
  FROM stg_activity
  JOIN subscription_owners owner USING (subscription_id)
  JOIN report_days ON day BETWEEN from_date AND to_date
),
pairs AS (
  SELECT DISTINCT country, acq_taxonomy
  FROM customer_labels SEMI JOIN stg_activity USING (customer_id)
)
SELECT
  day,
  country,
  acq_taxonomy,
  count(DISTINCT customer_id) FILTER (is_live) AS daily_active_customers,
  count(DISTINCT customer_id) FILTER (is_live IS NOT NULL) AS active_customers_32d,
  count(DISTINCT subscription_id) AS live_subscriptions
FROM (
  SELECT * FROM sightings JOIN customer_labels USING (customer_id) WHERE country IS NOT NULL
  UNION ALL BY NAME
  SELECT *, unnest((SELECT list(day) FROM report_days)) AS day FROM pairs
)
GROUP BY ALL
