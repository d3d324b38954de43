SELECT
  customer_id,
  if(count(named) < count(*), 'Unknown', min(named)) AS acq_taxonomy
FROM (SELECT customer_id, taxonomy_business_category_group AS named FROM acq_orders)
GROUP BY customer_id
