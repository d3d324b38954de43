-- uses: periods_by_tolerance
SELECT
  grain,
  tolerance::BIGINT AS tolerance_days,
  count(DISTINCT id) AS entities,
  count(id) AS periods,
  count(*) FILTER (period_index = 2) AS split_entities,
  ifnull(sum(last_day - first_day + 1) FILTER (period_index = 1), 0)::BIGINT AS first_period_days
FROM (
  SELECT grain, unnest([0, 1, 7, 30]) AS tolerance
  FROM (VALUES ('customer'), ('subscription')) AS grains(grain)
)
LEFT JOIN periods_by_tolerance USING (grain, tolerance)
GROUP BY ALL
