SELECT * FROM activity UNION ALL BY NAME SELECT * EXCLUDE (loaded_at) FROM activity_delta
