-- uses: dim_customer, next_dim_customer
SELECT *, 'unchanged' AS action FROM (FROM next_dim_customer INTERSECT FROM dim_customer)
UNION ALL
SELECT *, if(customer_id IN (SELECT customer_id FROM dim_customer), 'update', 'insert')
FROM (FROM next_dim_customer EXCEPT FROM dim_customer)
