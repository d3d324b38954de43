-- The exact counts between which the nowcast is judged.
-- uses: report_days, delivered_activity
SELECT
  day,
  (SELECT count(DISTINCT customer_id) FROM activity WHERE day BETWEEN from_date AND to_date)
    AS observed_dau,
  (
    SELECT count(DISTINCT customer_id) FROM delivered_activity
    WHERE day BETWEEN from_date AND to_date
  ) AS later_dau
FROM report_days
WHERE day > $snapshot - 32
