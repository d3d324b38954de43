-- uses: stg_activity
SELECT
  day,
  count(*) FILTER (idle < 1) AS dau,
  count(*) FILTER (idle < 7) AS active_7d,
  count(*) FILTER (idle < 30) AS active_30d,
  count(*) FILTER (idle < 90) AS active_90d
FROM (
  SELECT day, customer_id, day - max(to_date) AS idle
  FROM (
    SELECT unnest(generate_series(min(from_date), $snapshot, INTERVAL 1 DAY))::DATE AS day
    FROM stg_activity
  )
  LEFT JOIN stg_activity ON day BETWEEN from_date AND to_date + 89
  GROUP BY day, customer_id
)
GROUP BY ALL
