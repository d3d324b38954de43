-- uses: active_users_daily, next_active_users_daily
SELECT
  coalesce(fresh.day, stored.day) AS day,
  coalesce(fresh.country, stored.country) AS country,
  coalesce(fresh.acq_taxonomy, stored.acq_taxonomy) AS acq_taxonomy,
  fresh.* EXCLUDE (day, country, acq_taxonomy),
  CASE
    WHEN stored.day IS NULL THEN 'insert'
    WHEN fresh.day IS NULL THEN 'delete'
    WHEN fresh IS DISTINCT FROM stored THEN 'update'
    ELSE 'unchanged'
  END AS action
FROM next_active_users_daily AS fresh
FULL JOIN active_users_daily AS stored
  ON fresh.day = stored.day
  AND fresh.country IS NOT DISTINCT FROM stored.country
  AND fresh.acq_taxonomy = stored.acq_taxonomy
