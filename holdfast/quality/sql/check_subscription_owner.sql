SELECT
  subscription_id,
  count(DISTINCT customer_id) AS customer_count,
  list_sort(list(DISTINCT customer_id)) AS customer_ids,
  count(*) AS row_count
FROM activity
GROUP BY subscription_id
HAVING customer_count > 1
