-- uses: filter_options, kpis, monthly_metrics, monthly_scorecard, acquisition_by_month
-- uses: overview_by_group, monthly_churn, cohort_heatmap, retention_curve, retention_curve_by_group
SELECT
  unnest([1, 2])::BIGINT AS run_number, panel, unnest(['computed', 'reused']) AS action, row_count
FROM (VALUES
  ('filter_options', (SELECT count(*) FROM filter_options)),
  ('kpis', (SELECT count(*) FROM kpis)),
  ('monthly_metrics', (SELECT count(*) FROM monthly_metrics)),
  ('monthly_scorecard', (SELECT count(*) FROM monthly_scorecard)),
  ('acquisition_by_month', (SELECT count(*) FROM acquisition_by_month)),
  ('overview_by_group', (SELECT count(*) FROM overview_by_group)),
  ('monthly_churn', (SELECT count(*) FROM monthly_churn)),
  ('cohort_heatmap', (SELECT count(*) FROM cohort_heatmap)),
  ('retention_curve', (SELECT count(*) FROM retention_curve)),
  ('retention_curve_by_group', (SELECT count(*) FROM retention_curve_by_group))
) AS panels(panel, row_count)
