-- uses: stg_activity, customer_periods
WITH intervals AS (
  SELECT DISTINCT true AS is_spell, customer_id, subscription_id AS id, from_date, to_date
  FROM stg_activity
  UNION ALL
  SELECT false, * EXCLUDE (is_first_subscription_period) FROM customer_periods
),
pairs AS (
  SELECT
    customer_id,
    is_spell,
    a.id = b.id AND a.from_date = b.from_date AND a.to_date = b.to_date AS is_same
  FROM intervals a
  JOIN intervals b USING (customer_id, is_spell)
  WHERE greatest(a.from_date, b.from_date) <= least(a.to_date, b.to_date)
)
SELECT
  customer_id,
  count(*) FILTER (is_spell AND is_same) AS spells,
  count(*) FILTER (is_spell AND NOT is_same) // 2 AS overlapping_spell_pairs,
  count(*) FILTER (NOT is_spell AND is_same) AS periods,
  count(*) FILTER (NOT is_spell AND NOT is_same) // 2 AS overlapping_period_pairs
FROM pairs
GROUP BY ALL
