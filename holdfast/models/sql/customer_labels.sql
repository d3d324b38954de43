-- uses: stg_customers, stg_acq_orders
SELECT customer_id, country, ifnull(acq_taxonomy, 'Unknown') AS acq_taxonomy
FROM stg_customers
LEFT JOIN stg_acq_orders USING (customer_id)
