SELECT
  load_day,
  count(*) AS row_count,
  count(*) FILTER (from_date IS NULL OR to_date IS NULL) AS null_date_rows,
  count(*) FILTER (to_date < from_date) AS reversed_rows,
  count(*) FILTER (NOT is_registered) AS orphan_rows,
  count(*) FILTER (delay >= 32) AS late_rows,
  max(delay) AS max_delay_days
FROM (
  SELECT
    *,
    loaded_at::DATE AS load_day,
    if(from_date <= to_date, load_day - to_date, NULL) AS delay,
    customer_id IN (
      SELECT customer_id FROM customers UNION SELECT customer_id FROM customers_delta
    ) AS is_registered
  FROM activity_delta
)
GROUP BY ALL
