-- uses: profile_by_dimension
SELECT
  dimension,
  own.value,
  first(other.value ORDER BY other.customers DESC, other.value) AS usual_value,
  own.customers
FROM profile_by_dimension own
JOIN profile_by_dimension other USING (dimension)
WHERE nfc_normalize(lower(trim(own.value, ' '))) = nfc_normalize(lower(trim(other.value, ' ')))
GROUP BY dimension, own.value, own.customers
HAVING usual_value <> own.value
