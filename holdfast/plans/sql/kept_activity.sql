-- uses: kept_customers
SELECT * FROM activity SEMI JOIN kept_customers USING (customer_id) WHERE from_date <= to_date
