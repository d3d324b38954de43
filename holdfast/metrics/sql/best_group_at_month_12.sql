-- uses: retention_curve_by_group
SELECT
  * EXCLUDE (tenure),
  1 + (
    SELECT count(*) FROM retention_curve_by_group better
    WHERE better.tenure = 12 AND better.never_churned > own.never_churned
  ) AS retention_rank
FROM retention_curve_by_group own
WHERE tenure = 12
