-- uses: chosen_customers, cohort_members
SELECT
  chosen_country AS country,
  chosen_group AS acq_taxonomy,
  cohort_month,
  tenure,
  count(*) AS cohort_size,
  count(*) FILTER (is_survivor) / count(*) AS never_churned,
  count(*) FILTER (is_active) / count(*) AS total
FROM chosen_customers
JOIN cohort_members USING (customer_id)
WHERE tenure <= 24
GROUP BY ALL
