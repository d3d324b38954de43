WITH delivered AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM activity_delta),
well_formed AS (FROM delivered WHERE from_date <= to_date)
SELECT *, 'rejected' AS outcome FROM (FROM delivered EXCEPT FROM well_formed)
UNION ALL
SELECT *, 'known' FROM (FROM well_formed INTERSECT FROM activity)
UNION ALL
SELECT *, 'accepted' FROM (FROM well_formed EXCEPT FROM activity)
