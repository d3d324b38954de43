-- uses: mau_by_country, quarter_cohort_curves, best_group_at_month_12, activation_by_group
-- uses: dau_last_90, customer_states, dim_subscription
SELECT country AS subject, mau::DOUBLE AS value FROM mau_by_country WHERE month = DATE '2024-07-01'
UNION ALL
SELECT acq_taxonomy || ' at month ' || tenure, never_churned
FROM quarter_cohort_curves
WHERE cohort_quarter = DATE '2023-01-01' AND tenure <= 12
UNION ALL
SELECT acq_taxonomy, never_churned FROM best_group_at_month_12
UNION ALL
SELECT acq_taxonomy, activation_rate FROM activation_by_group
UNION ALL
SELECT day::VARCHAR, dau FROM dau_last_90
UNION ALL
SELECT acq_taxonomy, avg(held)
FROM customer_states
WHERE is_active AND month = DATE '2024-07-01'
GROUP BY ALL
UNION ALL
SELECT country, sum(active_days) / sum(lifespan_days) FROM dim_subscription GROUP BY ALL
