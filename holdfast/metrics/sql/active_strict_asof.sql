-- uses: stg_activity, active_window_asof
SELECT customer_id FROM active_window_asof
INTERSECT
SELECT customer_id FROM stg_activity WHERE $snapshot BETWEEN from_date AND to_date
