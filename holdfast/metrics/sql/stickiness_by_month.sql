-- uses: monthly_metrics, stg_activity
SELECT
  month,
  mau,
  count(day) / day(last_day(month)) AS mean_dau,
  mean_dau / nullif(mau, 0) AS stickiness
FROM monthly_metrics
LEFT JOIN (
  SELECT DISTINCT
    customer_id,
    unnest(generate_series(from_date, least(to_date, $snapshot), INTERVAL 1 DAY)) AS day
  FROM stg_activity SEMI JOIN customers USING (customer_id)
) ON date_trunc('month', day) = month
GROUP BY month, mau
