-- uses: chosen_customers, customer_states
SELECT
  *,
  churned / nullif(lag(mau) OVER (PARTITION BY country, acq_taxonomy ORDER BY month), 0)
    AS churn_rate
FROM (
  SELECT
    chosen_country AS country,
    chosen_group AS acq_taxonomy,
    month,
    count(*) FILTER (is_active) AS mau,
    count(*) FILTER (state = 'new') AS new_customers,
    count(*) FILTER (state = 'churned') AS churned,
    count(*) FILTER (state = 'reactivated') AS reactivated
  FROM chosen_customers
  JOIN customer_states USING (customer_id)
  GROUP BY ALL
)
