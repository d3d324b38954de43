-- uses: fct_customer_month, next_fct_customer_month
SELECT changed.*, if(stored.cohort_month IS NULL, 'insert', 'update') AS action
FROM (FROM next_fct_customer_month EXCEPT FROM fct_customer_month) AS changed
LEFT JOIN fct_customer_month AS stored USING (customer_id, calendar_month)
