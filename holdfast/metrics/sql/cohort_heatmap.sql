-- uses: cohort_matrix
SELECT
  metric, cohort_month,
  shares[1] AS m0, shares[2] AS m1, shares[3] AS m2, shares[4] AS m3, shares[5] AS m4,
  shares[6] AS m5, shares[7] AS m6, shares[8] AS m7, shares[9] AS m8, shares[10] AS m9,
  shares[11] AS m10, shares[12] AS m11, shares[13] AS m12
FROM (
  SELECT metric, cohort_month, list(share ORDER BY tenure) AS shares
  FROM cohort_matrix UNPIVOT (share FOR metric IN (never_churned, total))
  WHERE cohort_month >= DATE '2022-01-01'
  GROUP BY ALL
)
