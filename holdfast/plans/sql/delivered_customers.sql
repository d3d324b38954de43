SELECT DISTINCT ON (customer_id) customer_id, customer_country
FROM (FROM customers UNION ALL BY NAME FROM customers_delta)
ORDER BY loaded_at DESC NULLS LAST, customer_country DESC NULLS LAST
