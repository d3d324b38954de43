-- uses: kept_customers
SELECT DISTINCT ON (customer_id) *
FROM acq_orders SEMI JOIN kept_customers USING (customer_id)
ORDER BY taxonomy_business_category_group NULLS FIRST
