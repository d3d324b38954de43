-- uses: customer_flags
SELECT
  acq_taxonomy,
  count(*) AS registered,
  count(*) FILTER (is_ever_active) AS ever_active,
  registered - ever_active AS never_active,
  ever_active / registered AS activation_rate
FROM customer_flags
GROUP BY acq_taxonomy
