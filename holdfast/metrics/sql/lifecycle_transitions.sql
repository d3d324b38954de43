-- uses: customer_states
SELECT *, customers / sum(customers) OVER (PARTITION BY month, from_state) AS share
FROM (
  SELECT present.month, past.state AS from_state, present.state AS to_state, count(*) AS customers
  FROM customer_states present
  JOIN customer_states past
    ON past.customer_id = present.customer_id AND past.month = present.month - INTERVAL 1 MONTH
  GROUP BY ALL
)
