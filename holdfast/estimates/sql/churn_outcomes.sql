-- Whom the churn model scores, and what became of them.
-- uses: stg_activity, spell_months
SELECT
  customer_id,
  count(DISTINCT month) FILTER (month BETWEEN '2024-05-01' AND '2024-07-01') < 3 AS churned
FROM spell_months
SEMI JOIN customers USING (customer_id)
SEMI JOIN (FROM stg_activity WHERE '2024-04-30' BETWEEN from_date AND to_date) USING (customer_id)
GROUP BY ALL
