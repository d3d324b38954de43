-- uses: cohort_members
SELECT
  cohort_month,
  acq_taxonomy,
  cohort_size,
  min(tenure) FILTER (survivors < cohort_size / 2) AS median_lifetime
FROM (
  SELECT
    cohort_month, acq_taxonomy, tenure,
    count(*) AS cohort_size,
    count(*) FILTER (is_survivor) AS survivors
  FROM cohort_members
  GROUP BY ALL
)
GROUP BY ALL
