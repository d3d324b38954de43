-- Whom the win-back model scores, and what became of them.
-- uses: spell_months
SELECT customer_id, bool_or(month BETWEEN '2024-05-01' AND '2024-07-01') AS returned
FROM spell_months
SEMI JOIN customers USING (customer_id)
GROUP BY ALL
HAVING bool_or(month < '2024-04-01') AND NOT bool_or(month = '2024-04-01')
