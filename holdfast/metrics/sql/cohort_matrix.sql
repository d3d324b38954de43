-- uses: cohort_members
SELECT
  cohort_month,
  tenure,
  count(*) AS cohort_size,
  count(*) FILTER (is_survivor) / count(*) AS never_churned,
  count(*) FILTER (is_active) / count(*) AS total
FROM cohort_members
WHERE tenure <= 24
GROUP BY ALL
