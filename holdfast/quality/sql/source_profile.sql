-- uses: customer_flags
SELECT
  (SELECT count(*) FROM customers) AS registered,
  (SELECT count(*) FROM customer_flags WHERE is_ever_active) AS ever_active,
  (SELECT count(*) FROM customer_flags WHERE NOT is_ever_active) AS never_active,
  (
    SELECT count(*) FROM customer_flags ANTI JOIN acq_orders USING (customer_id)
    WHERE is_ever_active
  ) AS ever_active_without_acq,
  count(*) AS activity_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activity)) AS repeated_rows,
  count(*) FILTER (from_date IS NULL OR to_date IS NULL) AS null_date_rows,
  count(*) FILTER (to_date < from_date) AS reversed_rows,
  count(DISTINCT subscription_id) AS subscriptions,
  (SELECT ifnull(max(n), 0) FROM (SELECT count(*) AS n FROM activity GROUP BY subscription_id))
    AS max_rows_per_subscription,
  min(from_date) FILTER (from_date <= to_date) AS first_date,
  max(to_date) FILTER (from_date <= to_date) AS last_date
FROM activity
