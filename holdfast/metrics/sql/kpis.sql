-- uses: customer_flags
SELECT
  count(*) AS registered,
  count(*) FILTER (is_ever_active) AS ever_active,
  if(registered = 0, 0, ever_active / registered) AS activation_rate,
  (SELECT count(DISTINCT subscription_id) FROM activity SEMI JOIN customers USING (customer_id))
    AS total_subscriptions,
  count(*) FILTER (in_july) AS latest_mau,
  count(*) FILTER (in_window) AS active_window
FROM customer_flags
