-- Periods at each grain and tolerance. One opens on a start that no earlier spell reaches, and
-- closes on an end that no spell continues; the n-th opening belongs to the n-th closing.
-- uses: stg_activity
WITH dated AS (
  SELECT 'customer' AS grain, customer_id AS id, from_date, to_date FROM stg_activity
  UNION
  SELECT 'subscription', subscription_id, from_date, to_date FROM stg_activity
),
starts AS (
  SELECT grain, id, day, day - (
    SELECT max(to_date) FROM dated o WHERE o.grain = s.grain AND o.id = s.id AND o.from_date < s.day
  ) AS distance
  FROM (SELECT DISTINCT grain, id, from_date AS day FROM dated) s
),
ends AS (
  SELECT grain, id, day, (
    SELECT min(from_date) FROM dated o WHERE o.grain = e.grain AND o.id = e.id AND o.to_date > e.day
  ) - day AS distance
  FROM (SELECT DISTINCT grain, id, to_date AS day FROM dated) e
),
bounds AS (
  SELECT *, row_number() OVER (PARTITION BY side, tolerance, grain, id ORDER BY day) AS period_index
  FROM (SELECT 'open' AS side, * FROM starts UNION ALL SELECT 'close', * FROM ends)
  JOIN unnest([0, 1, 7, 30]) AS choices(tolerance) ON coalesce(distance > tolerance, true)
)
SELECT grain, tolerance, id, period_index, min(day) AS first_day, max(day) AS last_day
FROM bounds
GROUP BY ALL
