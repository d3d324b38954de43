-- uses: spell_months, customer_labels
SELECT month, country, acq_taxonomy, count(DISTINCT customer_id) AS mau
FROM spell_months
JOIN customer_labels USING (customer_id)
GROUP BY ALL
