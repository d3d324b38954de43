-- uses: active_users_daily, stg_activity, customer_labels, report_days
SELECT active_users_daily.* REPLACE (ifnull(in_60_days, 0) AS active_customers_32d)
FROM active_users_daily
LEFT JOIN (
  SELECT day, country, acq_taxonomy, count(DISTINCT customer_id) AS in_60_days
  FROM stg_activity
  JOIN customer_labels USING (customer_id)
  JOIN report_days ON day BETWEEN from_date AND to_date + 59
  GROUP BY ALL
) USING (day, country, acq_taxonomy)
