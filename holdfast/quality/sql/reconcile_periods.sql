-- uses: customer_periods, spell_months, cohort_retention
SELECT
  (SELECT count(*) FROM customer_periods) AS n_periods,
  (SELECT count(DISTINCT customer_id) FROM stg_activity) AS n_customers,
  (
    SELECT count(*) FROM customer_periods
    WHERE DATE '2023-07-01'
      BETWEEN date_trunc('month', subscription_period_start) AND subscription_period_end
  ) AS approx_mau_flag,
  (SELECT count(DISTINCT customer_id) FROM spell_months WHERE month = DATE '2023-07-01') AS raw_mau,
  (SELECT count(*) FILTER (total_retention < never_churned_retention) FROM cohort_retention)
    AS violations
