-- uses: cohort_retention
SELECT
  cohort_month,
  count(*) AS cells,
  count(*) FILTER (cell.retained_total < cell.retained_never_churned) AS below_survival,
  count(*) FILTER (cell.retained_never_churned > earlier.retained_never_churned) AS survival_rises,
  count(*) FILTER (cell.retained_total > earlier.retained_total) AS total_rises,
  sum(cell.retained_total - cell.retained_never_churned)::BIGINT AS winback_months
FROM cohort_retention cell
LEFT JOIN (SELECT * REPLACE (tenure + 1 AS tenure) FROM cohort_retention) earlier
  USING (cohort_month, country, acq_taxonomy, tenure)
GROUP BY ALL
