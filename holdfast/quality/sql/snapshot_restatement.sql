-- uses: fct_customer_month, next_fct_customer_month
SELECT
  calendar_month AS month,
  count(*) FILTER (published.has_active_subscription) AS mau_old,
  count(*) FILTER (restated.has_active_subscription) AS mau_new,
  count(*) FILTER (published.is_new_customer) AS acquired_old,
  count(*) FILTER (restated.is_new_customer) AS acquired_new,
  count(*) FILTER (published.has_churned_this_month) AS churned_old,
  count(*) FILTER (restated.has_churned_this_month) AS churned_new
FROM next_fct_customer_month AS restated
LEFT JOIN fct_customer_month AS published USING (customer_id, calendar_month)
WHERE calendar_month <= $snapshot
GROUP BY ALL
