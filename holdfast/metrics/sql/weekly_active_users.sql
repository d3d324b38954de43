-- uses: stg_activity
SELECT week_start, count(DISTINCT customer_id) AS wau
FROM (
  SELECT unnest(generate_series(
    date_trunc('week', min(from_date)), DATE '2024-08-05', INTERVAL 7 DAY
  ))::DATE AS week_start
  FROM stg_activity
)
LEFT JOIN stg_activity ON from_date <= week_start + 6 AND to_date >= week_start
GROUP BY ALL
