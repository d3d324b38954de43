-- uses: customer_flags
SELECT unnest(['country', 'acq_taxonomy']) AS dimension, 0::BIGINT AS position, 'All' AS value
UNION ALL
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY value), value
FROM (
  SELECT 'country' AS dimension, country AS value FROM customer_flags WHERE is_ever_active
  UNION
  SELECT 'acq_taxonomy', acq_taxonomy FROM customer_flags WHERE is_ever_active
)
WHERE value IS NOT NULL
