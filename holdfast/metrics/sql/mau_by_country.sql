-- uses: customer_states
SELECT month, country, count(*) FILTER (is_active) AS mau FROM customer_states GROUP BY ALL
