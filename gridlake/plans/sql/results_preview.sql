SELECT * FROM race_results
ORDER BY race_id, position NULLS LAST, driver_name NULLS LAST, published_at
LIMIT 3
