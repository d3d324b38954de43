SELECT
  customer_id,
  min(registration.loaded_at)::DATE AS first_seen_day,
  min(from_date) AS first_spell_start,
  count(from_date) > 0 AS is_activated
FROM (FROM customers_delta ANTI JOIN customers USING (customer_id)) AS registration
LEFT JOIN (FROM activity_delta WHERE from_date <= to_date) USING (customer_id)
GROUP BY ALL
