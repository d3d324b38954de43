-- uses: cohort_retention
SELECT * EXCLUDE (cohort_month, country, retained_never_churned, retained_total)
FROM cohort_retention
WHERE (cohort_month, country) = (DATE '2023-01-01', 'North Kestria')
ORDER BY tenure, acq_taxonomy
