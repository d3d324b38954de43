-- uses: stg_activity
SELECT
  customer_id,
  subscription_id,
  from_date,
  to_date,
  CASE
    WHEN from_date IS NULL THEN 'null_from_date'
    WHEN to_date IS NULL THEN 'null_to_date'
    ELSE 'reversed'
  END AS reason,
  count(*) AS copies,
  subscription_id NOT IN (SELECT subscription_id FROM stg_activity) AS subscription_lost
FROM activity
WHERE (from_date <= to_date) IS NOT TRUE
GROUP BY 1, 2, 3, 4
