-- uses: stg_activity
SELECT *, (
  SELECT count(DISTINCT customer_id) FROM stg_activity
  WHERE window_start IS NULL OR (from_date <= window_end AND to_date >= window_start)
) AS active_customers
FROM (VALUES
  ('day', $snapshot, $snapshot),
  ('week', DATE '2024-08-12', DATE '2024-08-18'),
  ('month', DATE '2024-08-01', DATE '2024-08-31'),
  ('last_7', $snapshot - 6, $snapshot),
  ('last_30', $snapshot - 29, $snapshot),
  ('last_32', $snapshot - 31, $snapshot),
  ('last_90', $snapshot - 89, $snapshot),
  ('ever', NULL, NULL)
) AS windows(window_name, window_start, window_end)
