SELECT race_id, driver_name, published_at, position, points,
    CASE WHEN row_number() OVER (PARTITION BY r) > 1 THEN 'duplicate'
         WHEN driver_name IS NULL THEN 'no_driver'
         WHEN published_at < max(published_at) OVER (PARTITION BY race_id, driver_name)
            THEN 'superseded'
         WHEN position IS NULL THEN 'no_position'
         WHEN position NOT BETWEEN 1 AND 20 THEN 'bad_position'
         WHEN points NOT BETWEEN 0 AND 26 THEN 'bad_points'
         WHEN circuit IS NULL OR circuit NOT IN (SELECT circuit_name FROM circuits_metadata)
            THEN 'unknown_circuit'
         ELSE 'accepted' END AS verdict
FROM race_results r
