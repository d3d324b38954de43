-- uses: dim_customer
WITH observed AS (
  SELECT
    acq_taxonomy,
    least(first_period_end, $snapshot - 31) - first_activation_date + 1 AS days,
    first_period_end < $snapshot - 31 AS has_churned
  FROM dim_customer
  WHERE first_activation_date <= $snapshot - 31
)
SELECT
  *,
  product(1 - churned / at_risk) OVER (PARTITION BY acq_taxonomy ORDER BY duration_days) AS survival
FROM (
  SELECT
    acq_taxonomy,
    duration_days,
    count(*) AS at_risk,
    count(*) FILTER (has_churned AND days = duration_days) AS churned
  FROM (SELECT DISTINCT acq_taxonomy, days AS duration_days FROM observed WHERE has_churned)
  JOIN observed USING (acq_taxonomy)
  WHERE days >= duration_days
  GROUP BY ALL
)
