-- uses: monthly_metrics
SELECT
  metric,
  max(month) AS month,
  max(value) FILTER (month = DATE '2024-07-01') AS current_value,
  max(value) FILTER (month = DATE '2024-06-01') AS previous_value,
  100 * (current_value - previous_value) / nullif(previous_value, 0) AS delta_pct,
  list(value ORDER BY month) FILTER (month >= DATE '2023-08-01') AS last_12
FROM monthly_metrics UNPIVOT (value FOR metric IN (mau, new_customers, churned, reactivated))
GROUP BY metric
HAVING count(*) >= 2
