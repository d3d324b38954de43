-- uses: cohort_members
SELECT
  acq_taxonomy,
  date_trunc('quarter', cohort_month)::DATE AS cohort_quarter,
  tenure,
  count(*) AS cohort_size,
  count(*) FILTER (is_survivor) / count(*) AS never_churned,
  count(*) FILTER (is_active) / count(*) AS total
FROM cohort_members
GROUP BY ALL
