-- uses: stg_activity
SELECT subscription_id, min(customer_id) AS customer_id FROM stg_activity GROUP BY ALL
