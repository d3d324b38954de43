-- uses: customer_flags
SELECT
  acq_taxonomy,
  count(DISTINCT customer_id) AS registered,
  count(DISTINCT subscription_id) AS subscriptions,
  count(DISTINCT customer_id) FILTER (in_july) AS mau
FROM customer_flags
LEFT JOIN activity USING (customer_id)
GROUP BY ALL
ORDER BY registered DESC
