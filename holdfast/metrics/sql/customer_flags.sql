-- uses: customer_labels, stg_activity
SELECT
  customer_id,
  country,
  acq_taxonomy,
  count(from_date) > 0 AS is_ever_active,
  count(*) FILTER (from_date <= DATE '2024-07-31' AND to_date >= DATE '2024-07-01') > 0 AS in_july,
  count(country) FILTER (from_date <= $snapshot AND to_date >= $snapshot - 31) > 0 AS in_window
FROM customer_labels
LEFT JOIN stg_activity USING (customer_id)
GROUP BY ALL
