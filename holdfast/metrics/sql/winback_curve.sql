-- uses: customer_states
SELECT
  churn_month,
  months_since,
  count(*) AS churned,
  count(*) FILTER (has_returned) AS returned,
  count(*) FILTER (has_returned) / count(*) AS winback_rate
FROM (
  SELECT
    churn.month AS churn_month,
    datediff('month', churn.month, later.month) AS months_since,
    bool_or(later.is_active) OVER (PARTITION BY customer_id, churn.month ORDER BY later.month)
      AS has_returned
  FROM customer_states churn
  JOIN customer_states later USING (customer_id)
  WHERE churn.state = 'churned' AND later.month > churn.month
)
GROUP BY ALL
