-- uses: customer_states
SELECT
  month,
  count(*) FILTER (is_active) AS mau,
  count(*) FILTER (is_survivor) AS mau_survival,
  count(*) FILTER (state = 'new') AS new_customers,
  count(*) FILTER (state = 'churned') AS churned,
  count(*) FILTER (state = 'reactivated') AS reactivated
FROM customer_states
GROUP BY ALL
