-- uses: customer_states
SELECT month, count(*) AS new_customers FROM customer_states WHERE state = 'new' GROUP BY ALL
