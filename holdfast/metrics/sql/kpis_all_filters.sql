-- uses: filter_choices, chosen_customers
SELECT
  chosen_country AS country,
  chosen_group AS acq_taxonomy,
  count(customer_id) AS registered,
  count(*) FILTER (is_ever_active) AS ever_active,
  if(registered = 0, 0, ever_active / registered) AS activation_rate,
  ifnull(max(subscriptions), 0) AS total_subscriptions,
  count(*) FILTER (in_july) AS latest_mau,
  count(*) FILTER (in_window) AS active_window
FROM filter_choices
LEFT JOIN chosen_customers USING (chosen_country, chosen_group)
LEFT JOIN (
  SELECT chosen_country, chosen_group, count(DISTINCT subscription_id) AS subscriptions
  FROM chosen_customers JOIN activity USING (customer_id)
  GROUP BY ALL
) USING (chosen_country, chosen_group)
GROUP BY chosen_country, chosen_group
