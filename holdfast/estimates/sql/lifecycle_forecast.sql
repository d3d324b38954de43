-- uses: lifecycle_transitions, customer_states
WITH RECURSIVE pooled AS (FROM lifecycle_transitions WHERE month >= DATE '2023-08-01'),
states AS (SELECT unnest(['new', 'retained', 'reactivated', 'churned', 'dormant']) AS state),
chances AS (
  SELECT from_state, to_state, customers / sum(customers) OVER (PARTITION BY from_state) AS chance
  FROM pooled
  UNION ALL
  SELECT state, state, if(state IN (SELECT from_state FROM pooled), 0, 1) FROM states
),
projected AS (
  SELECT DATE '2024-07-01' AS month, state, count(customer_id)::DOUBLE AS expected_customers
  FROM states
  LEFT JOIN (FROM customer_states WHERE month = DATE '2024-07-01') USING (state)
  GROUP BY state
  UNION ALL
  SELECT (month + INTERVAL 1 MONTH)::DATE, to_state, sum(expected_customers * chance)
  FROM projected
  JOIN chances ON from_state = state
  WHERE month < DATE '2025-07-01'
  GROUP BY 1, 2
)
SELECT * FROM projected WHERE month > DATE '2024-07-01'
