SELECT * FROM acq_orders UNION ALL BY NAME SELECT * EXCLUDE (loaded_at) FROM acq_orders_delta
