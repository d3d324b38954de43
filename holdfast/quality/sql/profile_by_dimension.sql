SELECT
  dimension,
  value,
  count(*) AS row_count,
  count(DISTINCT customer_id) AS customers,
  count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS row_share
FROM (
  SELECT 'country' AS dimension, customer_country AS value, customer_id FROM customers
  UNION ALL
  SELECT 'acq_group', taxonomy_business_category_group, customer_id FROM acq_orders
)
GROUP BY dimension, value
