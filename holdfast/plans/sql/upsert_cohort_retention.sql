-- uses: cohort_retention, next_cohort_retention
SELECT
  cohort_month,
  country,
  acq_taxonomy,
  tenure,
  fresh.* EXCLUDE (cohort_month, country, acq_taxonomy, tenure),
  CASE
    WHEN stored.cohort_size IS NULL THEN 'insert'
    WHEN fresh.cohort_size IS NULL THEN 'delete'
    WHEN fresh IS DISTINCT FROM stored THEN 'update'
    ELSE 'unchanged'
  END AS action
FROM next_cohort_retention AS fresh
FULL JOIN cohort_retention AS stored USING (cohort_month, country, acq_taxonomy, tenure)
