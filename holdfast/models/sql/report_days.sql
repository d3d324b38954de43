SELECT unnest(generate_series(DATE '2023-01-01', $snapshot, INTERVAL 1 DAY))::DATE AS day
