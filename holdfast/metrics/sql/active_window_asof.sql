-- uses: stg_activity
SELECT customer_id, max(least(to_date, $snapshot)) AS last_active_day
FROM stg_activity
WHERE from_date <= $snapshot
GROUP BY customer_id
HAVING last_active_day > $snapshot - 32
